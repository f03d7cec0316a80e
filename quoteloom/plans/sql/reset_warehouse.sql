-- uses: load_quote_staging, append_tier_facts
SELECT *, if(exists_after, CAST(0 AS BIGINT), NULL) AS rows_after
FROM (
    SELECT 'dim_asset' AS table_name, count(*) AS rows_before, true AS exists_after FROM stored_assets
    UNION ALL SELECT 'fact_quotes', count(*), true FROM stored_quotes
    UNION ALL SELECT 'stg_quotes', count(*), true FROM load_quote_staging
    UNION ALL SELECT 'fact_cap_tiers', count(*), true FROM append_tier_facts
    UNION ALL SELECT 'fact_fx', count(*), false FROM stored_rates
    UNION ALL SELECT 'dim_currency', count(*), false FROM stored_currencies
)
