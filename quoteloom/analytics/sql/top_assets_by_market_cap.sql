SELECT run_id,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY market_cap DESC, id) AS INTEGER) AS place,
    id, market_cap, market_cap_rank
FROM (
    FROM market_quotes
    WHERE id IS NOT NULL AND isfinite(market_cap)
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY quote_id) = 1
)
QUALIFY place <= 100
