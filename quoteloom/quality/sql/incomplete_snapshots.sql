SELECT run_id, run.run_ts, run_type, total_extract, count(DISTINCT id) AS assets,
    total_extract - assets AS missing
FROM poll_runs run JOIN market_quotes USING (run_id)
GROUP BY run_id, run.run_ts, run_type, total_extract
HAVING missing > 0
