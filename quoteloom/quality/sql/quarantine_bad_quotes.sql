-- uses: dated_quotes
WITH checked AS (
    SELECT quote_id, run_id, id,
        id IS NULL AS missing_id,
        id IS NOT NULL AND quote_id > min(quote_id) OVER (PARTITION BY run_id, id) AS repeated_id,
        (isfinite(current_price) AND current_price > 0) IS NOT TRUE AS bad_price,
        last_updated IS NULL AS bad_time,
        market_cap_rank < 1 AS bad_rank,
        isfinite(high_24h) AND isfinite(low_24h) AND high_24h < low_24h AS inverted_range,
        length(id) > 50 OR length(symbol) > 100 OR length(name) > 500 OR length(image) > 500 AS too_long,
        len(list_filter(
            [market_cap, fully_diluted_valuation, total_volume, circulating_supply, total_supply, max_supply],
            lambda amount: abs(amount) >= pow(2, 63) AND NOT isnan(amount)
        )) > 0 AS too_large
    FROM dated_quotes
)
SELECT quote_id, reason, run_id, id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (quote_id, run_id, id)) INTO NAME reason VALUE broken)
WHERE broken
