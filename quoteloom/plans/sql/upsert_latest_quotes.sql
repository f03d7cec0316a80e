-- uses: dated_quotes, transform_market_snapshots
SELECT id, run_id, last_updated, current_price_usd
FROM (
    SELECT * FROM stored_quotes
    UNION ALL BY NAME
    SELECT raw.id, raw.run_id, quote_id, last_updated, clean.current_price AS current_price_usd
    FROM dated_quotes raw JOIN transform_market_snapshots clean USING (quote_id)
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY last_updated DESC, run_id DESC, quote_id, load_date DESC, current_price_usd DESC
) = 1
