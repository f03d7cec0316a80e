-- uses: dated_quotes, transform_market_snapshots, valid_rates
WITH rates AS (
    SELECT exchange_rate_date, first(exchange_rate ORDER BY run_id) AS exchange_rate
    FROM valid_rates
    WHERE exchange_rate_date IS NOT NULL
    GROUP BY ALL
), quotes AS (
    SELECT quote_id, last_updated, coalesce(last_updated, TIMESTAMP '9999-12-31') AS sought FROM dated_quotes
), candidates AS (
    FROM quotes ASOF JOIN rates ON sought >= exchange_rate_date
    UNION ALL
    FROM quotes ASOF JOIN rates ON sought < exchange_rate_date
)
SELECT quote_id, id, last_updated, exchange_rate_date, exchange_rate,
    abs(epoch_us(last_updated) - epoch_us(exchange_rate_date)) AS distance_micros,
    TRY(CAST(trunc(current_price) * exchange_rate AS DECIMAL(38, 18))
        + round(current_price % 1 * exchange_rate, 18)) AS price_ars
FROM candidates JOIN transform_market_snapshots USING (quote_id)
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY distance_micros, exchange_rate_date) = 1
