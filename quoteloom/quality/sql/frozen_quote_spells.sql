-- uses: dated_quotes
WITH polled AS (
    FROM dated_quotes
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY quote_id) = 1
), spells AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id)
        - row_number() OVER (PARTITION BY id, last_updated ORDER BY run_id) AS spell
    FROM polled
)
SELECT id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, last_updated,
    min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS polls
FROM spells
GROUP BY id, last_updated, spell
HAVING last_seen >= first_seen + INTERVAL 1 HOUR
