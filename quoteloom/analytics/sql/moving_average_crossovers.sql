-- uses: closes
WITH means AS (
    SELECT id, day, price AS close_price,
        avg(price) OVER (by_day ROWS 2 PRECEDING) AS short_mean,
        avg(price) OVER (by_day ROWS 6 PRECEDING) AS long_mean
    FROM closes
    WINDOW by_day AS (PARTITION BY id ORDER BY day)
    QUALIFY row_number() OVER by_day >= 7
)
SELECT id, day, if(short_mean > long_mean, 'above', 'below') AS side, close_price, short_mean, long_mean
FROM means
WHERE short_mean > 1.001 * long_mean OR short_mean < 0.999 * long_mean
QUALIFY side <> lag(side) OVER (PARTITION BY id ORDER BY day)
