-- uses: dated_quotes
WITH marked AS (
    SELECT id, last_updated, max(last_updated) OVER (
        PARTITION BY id ORDER BY run_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS mark
    FROM dated_quotes
    WHERE id IS NOT NULL
)
SELECT id,
    count(last_updated) FILTER (mark IS NULL OR last_updated > mark) AS fresh,
    count(*) FILTER (last_updated = mark) AS repolled,
    count(*) FILTER (last_updated < mark) AS late,
    count(*) FILTER (last_updated IS NULL) AS untimed,
    max(epoch_us(mark) - epoch_us(last_updated)) FILTER (last_updated < mark) AS max_late_micros
FROM marked
GROUP BY id
