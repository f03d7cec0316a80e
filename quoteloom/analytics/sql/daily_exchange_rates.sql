-- uses: valid_rates
WITH rates AS (
    SELECT exchange_rate_date AS set_at, arg_min(exchange_rate, run_id) AS rate
    FROM valid_rates
    WHERE exchange_rate > 0 AND exchange_rate_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT day, (SELECT arg_max(rate, set_at) FROM rates WHERE set_at < day + 1) AS close_rate
    FROM (
        SELECT CAST(unnest(generate_series(first_day, last_time, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT CAST(min(set_at) AS DATE) AS first_day, max(set_at) AS last_time FROM rates)
    )
)
SELECT day, count(rate) AS updates, coalesce(arg_min(rate, set_at), close_rate) AS open_rate,
    coalesce(max(rate), close_rate) AS high_rate, coalesce(min(rate), close_rate) AS low_rate, close_rate,
    CAST(close_rate - lag(close_rate) OVER (ORDER BY day) AS DECIMAL(16, 2)) AS rate_change
FROM calendar LEFT JOIN rates ON CAST(set_at AS DATE) = day
GROUP BY day, close_rate
