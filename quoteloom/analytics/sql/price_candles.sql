-- uses: ticks
SELECT id, period, CAST(date_trunc(period, last_updated) AS DATE) AS period_start,
    arg_min(price, last_updated) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, last_updated) AS close_price, count(*) AS ticks
FROM (SELECT *, unnest(['day', 'week']) AS period FROM ticks)
GROUP BY ALL
