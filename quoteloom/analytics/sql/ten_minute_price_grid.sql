-- uses: ticks
SELECT id, mark, max(last_updated) AS quoted_at, arg_max(price, last_updated) AS price
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, last_updated) + to_minutes(unnest(range(0, 70, 10))) AS mark
    FROM ticks
)
WHERE last_updated <= mark AND last_updated > mark - INTERVAL 1 HOUR
GROUP BY id, mark
