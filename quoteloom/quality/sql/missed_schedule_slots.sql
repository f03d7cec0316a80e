-- uses: load_quote_staging
WITH runs AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, run_ts) AS slot,
        run_id IN (SELECT run_id FROM load_quote_staging) AS loaded
    FROM poll_runs
    WHERE run_type = 'scheduled'
), missed AS (
    SELECT slot, count(loaded) AS runs, slot - to_minutes(10 * row_number() OVER (ORDER BY slot)) AS stretch
    FROM (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 10 MINUTE)) AS slot FROM runs)
    LEFT JOIN runs USING (slot)
    GROUP BY slot
    HAVING bool_or(loaded) IS NOT TRUE
)
SELECT min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots,
    CAST(sum(runs) AS BIGINT) AS failed_runs
FROM missed
GROUP BY stretch
