-- uses: daily_returns
SELECT *, 100 * product(1 + index_return) OVER (ORDER BY day) AS index_level
FROM (
    SELECT day, count(*) AS constituents, sum(day_return * cap_before) / sum(cap_before) AS index_return
    FROM daily_returns
    WHERE rank_before BETWEEN 1 AND 100 AND isfinite(cap_before) AND cap_before > 0
    GROUP BY day
)
