-- uses: ticks
SELECT id, date_trunc('hour', last_updated) AS hour_start,
    arg_min(price, last_updated) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, last_updated) AS close_price, count(*) AS ticks
FROM ticks
GROUP BY ALL
