-- uses: valid_rates
WITH kept AS (
    FROM valid_rates WHERE exchange_rate > 0 AND exchange_rate_date IS NOT NULL
)
SELECT run_id, exchange_rate_date, exchange_rate, lag(exchange_rate) OVER (ORDER BY run_id) AS previous_rate
FROM kept this
WHERE NOT EXISTS (FROM kept WHERE run_id < this.run_id AND exchange_rate_date >= this.exchange_rate_date)
QUALIFY exchange_rate IS DISTINCT FROM previous_rate
