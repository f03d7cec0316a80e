-- uses: ticks
WITH troughs AS (
    SELECT id, last_updated AS trough_at, price AS trough_price, peak_price
    FROM (SELECT *, max(price) OVER (PARTITION BY id ORDER BY last_updated) AS peak_price FROM ticks)
    WHERE price < peak_price
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY price / peak_price, last_updated) = 1
)
SELECT id, coalesce(1 - trough_price / peak_price, 0) AS drawdown,
    min(last_updated) FILTER (price = peak_price) AS peak_at, peak_price, trough_at, trough_price,
    min(last_updated) FILTER (price >= peak_price AND last_updated > trough_at) AS recovered_at
FROM ticks LEFT JOIN troughs USING (id)
GROUP BY ALL
