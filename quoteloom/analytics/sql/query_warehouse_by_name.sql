-- uses: append_tier_facts, quote_facts, first_sightings, valid_rates
WITH leaders AS (
    SELECT run_id, ranking, id, current_price_other_currency,
        count(*) OVER (PARTITION BY run_id, ranking) AS quotes
    FROM quote_facts JOIN rank_tiers USING (quote_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, ranking ORDER BY market_cap DESC NULLS LAST, id) = 1
)
SELECT run_id, ranking, total_market_cap, exchange_rate, 'Argentine Peso' AS currency_name,
    coalesce(quotes, 0) AS quotes, id AS leader_id, name AS leader_name,
    current_price_other_currency AS leader_price_ars, CAST(0 AS BIGINT) AS staged_rows
FROM append_tier_facts
JOIN valid_rates USING (run_id)
LEFT JOIN leaders USING (run_id, ranking)
LEFT JOIN first_sightings USING (id)
