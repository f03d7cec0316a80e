-- uses: ticks
SELECT id, last_updated, price,
    max(price) OVER last_day AS high_price, min(price) OVER last_day AS low_price,
    avg(price) OVER last_day AS mean_price, count(*) OVER last_day AS ticks
FROM ticks
WINDOW last_day AS (PARTITION BY id ORDER BY epoch_us(last_updated) RANGE 86399999999 PRECEDING)
