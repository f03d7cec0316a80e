-- uses: closes, daily_returns
WITH picks AS (
    SELECT today.day, id
    FROM closes today JOIN closes earlier USING (id)
    WHERE earlier.day = today.day - 7 AND today.market_cap_rank BETWEEN 1 AND 100
        AND today.price > earlier.price
    QUALIFY row_number() OVER (PARTITION BY today.day ORDER BY today.price / earlier.price DESC, id) <= 10
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day) + 1, (SELECT max(day) FROM closes), INTERVAL 1 DAY)) AS DATE)
        AS today
    FROM picks
), holdings AS (
    SELECT today, picks.id, day_return
    FROM calendar
    LEFT JOIN picks ON picks.day = today - 1
    LEFT JOIN daily_returns returns ON returns.id = picks.id AND returns.day = today
), days AS (
    SELECT today AS day, count(id) AS held, count(id) - count(day_return) AS unpriced,
        (SELECT 2 * count(DISTINCT id) - count(*) FROM picks WHERE picks.day IN (today - 1, today - 2))
            AS trades,
        coalesce(sum(day_return), 0) / 10 AS gross_return
    FROM holdings
    GROUP BY today
)
SELECT *, gross_return - 1e-4 * trades AS net_return, product(1 + net_return) OVER (ORDER BY day) AS equity
FROM days
