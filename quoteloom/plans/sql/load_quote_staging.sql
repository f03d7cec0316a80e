-- uses: dated_quotes, transform_market_snapshots, valid_rates
SELECT quote_id, raw.run_id, raw.id, symbol, name, image,
    clean.current_price AS current_price_usd,
    CAST(clean.market_cap AS DECIMAL(38, 2)) AS market_cap,
    CASE
        WHEN clean.market_cap IS NULL THEN '-'
        WHEN abs(raw.market_cap) >= 1e12 THEN printf('%.2fT', clean.market_cap / 1e12)
        WHEN abs(raw.market_cap) >= 1e9 THEN printf('%.2fB', clean.market_cap / 1e9)
        WHEN abs(raw.market_cap) >= 1e6 THEN printf('%.2fM', clean.market_cap / 1e6)
        WHEN abs(raw.market_cap) >= 1e3 THEN printf('%.2fK', clean.market_cap / 1e3)
        ELSE clean.market_cap || '.00'
    END AS market_cap_short_number,
    market_cap_rank, clean.total_volume,
    CAST(clean.market_cap_change_24h AS DECIMAL(38, 2)) AS market_cap_change_24h,
    CAST(clean.market_cap_change_percentage_24h AS DECIMAL(38, 2)) AS market_cap_change_percentage_24h,
    ath_date, atl_date, last_updated
FROM dated_quotes raw JOIN transform_market_snapshots clean USING (quote_id)
WHERE raw.run_id IN (SELECT run_id FROM valid_rates)
