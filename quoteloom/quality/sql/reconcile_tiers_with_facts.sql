-- uses: load_quote_staging, append_tier_facts, quote_facts
SELECT *, tier_total - fact_total AS excess
FROM (
    SELECT run_id, count(*) AS staged_rows,
        (SELECT count(*) FROM quote_facts WHERE run_id = staged.run_id) AS fact_rows,
        (SELECT coalesce(sum(total_market_cap), 0) FROM append_tier_facts
            WHERE run_id = staged.run_id) AS tier_total,
        (SELECT coalesce(sum(market_cap), 0) FROM quote_facts WHERE run_id = staged.run_id) AS fact_total
    FROM load_quote_staging staged
    GROUP BY run_id
)
WHERE staged_rows <> fact_rows
