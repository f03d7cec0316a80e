-- uses: daily_returns, closes
WITH outcomes AS (
    SELECT day_return, CAST(later.day - moved.day AS INTEGER) AS horizon_days,
        later.price / moved.price - 1 AS later_return
    FROM daily_returns moved JOIN closes later USING (id)
    WHERE abs(day_return) >= 0.05 AND horizon_days IN (1, 3, 7)
)
SELECT if(day_return > 0, 'up', 'down') AS direction, horizon_days, count(*) AS moves,
    count(*) FILTER (sign(later_return) = sign(day_return)) AS continued,
    avg(later_return) AS mean_return, median(later_return) AS median_return
FROM outcomes
GROUP BY ALL
