-- uses: usable_quotes
SELECT id, window_start, max(price) AS high_price, min(price) AS low_price,
    100 * (high_price / low_price - 1) AS range_pct
FROM (
    SELECT id, price,
        time_bucket(INTERVAL 10 MINUTE, last_updated) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM usable_quotes
)
GROUP BY id, window_start
HAVING range_pct >= 2
