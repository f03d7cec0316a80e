-- uses: ticks
WITH standing AS (
    SELECT id, price, last_updated AS since,
        lead(last_updated, 1, CAST(day + 1 AS TIMESTAMP)) OVER (PARTITION BY id ORDER BY last_updated) AS till
    FROM ticks
), parts AS (
    SELECT id, day, price, epoch_us(least(till, day + 1)) - epoch_us(greatest(since, day)) AS micros
    FROM standing JOIN (SELECT DISTINCT id, day FROM ticks) USING (id)
    WHERE micros > 0
)
SELECT id, day, sum(price * micros) / sum(micros) AS average_price,
    CAST(sum(micros) AS BIGINT) AS covered_micros
FROM parts
GROUP BY ALL
