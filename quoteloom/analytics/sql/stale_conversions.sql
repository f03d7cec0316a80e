-- uses: quote_facts
SELECT CAST(last_updated AS DATE) AS day, count(*) AS facts, count(*) FILTER (distance > 3600) AS stale_facts,
    avg(distance) AS mean_distance_seconds, max(distance) AS max_distance_seconds
FROM (SELECT *, abs(epoch_us(last_updated) - epoch_us(exchange_rate_date)) / 1e6 AS distance FROM quote_facts)
WHERE last_updated IS NOT NULL
GROUP BY ALL
