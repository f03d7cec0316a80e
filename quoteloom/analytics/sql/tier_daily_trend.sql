-- uses: append_tier_facts
WITH days AS (
    SELECT CAST(run_ts AS DATE) AS day, ranking, count(*) AS runs, min(total_market_cap) AS low_total,
        max(total_market_cap) AS high_total, first(total_market_cap ORDER BY run_id DESC) AS closing_total
    FROM append_tier_facts JOIN poll_runs USING (run_id)
    WHERE run_type = 'scheduled' AND total_market_cap IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
    100 * (today.closing_total - before.closing_total) / nullif(before.closing_total, 0) AS change_pct
FROM days today LEFT JOIN days before ON before.ranking = today.ranking AND before.day = today.day - 1
