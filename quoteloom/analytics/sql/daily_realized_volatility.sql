-- uses: ticks
SELECT id, day, count(*) AS step_count, sqrt(sum(step * step)) AS volatility, max(abs(step)) AS largest_step
FROM (
    SELECT id, day, ln(price / lag(price) OVER (PARTITION BY id, day ORDER BY last_updated)) AS step
    FROM ticks
)
WHERE step IS NOT NULL
GROUP BY ALL
