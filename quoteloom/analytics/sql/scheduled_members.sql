SELECT run_id, id, market_cap, market_cap_rank, sum(market_cap) OVER (PARTITION BY run_id) AS run_cap
FROM (
    FROM market_quotes JOIN poll_runs USING (run_id)
    WHERE run_type = 'scheduled' AND id IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY quote_id) = 1
)
