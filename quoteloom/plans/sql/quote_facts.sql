-- Every quote is tried against every known rate, and every fact against every earlier one.
-- uses: load_quote_staging, valid_rates
WITH rates AS (
    SELECT * FROM valid_rates
    WHERE exchange_rate_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange_rate_date ORDER BY run_id) = 1
), rated AS (
    SELECT quotes.*, exchange_rate, exchange_rate_date
    FROM load_quote_staging quotes JOIN rates ON rates.run_id <= quotes.run_id
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quotes.run_id, id
        ORDER BY abs(epoch_us(last_updated) - epoch_us(exchange_rate_date)), last_updated DESC, quote_id,
            if(last_updated IS NULL, -1, 1) * epoch_us(exchange_rate_date)
    ) = 1
)
SELECT fact.*,
    TRY(fact.current_price_usd - base.current_price_usd) AS price_change_since_last_update,
    100 * CAST(price_change_since_last_update AS DOUBLE) / nullif(base.current_price_usd, 0) AS percent,
    if(abs(percent) < 1e20, percent, NULL) AS price_change_percentage_since_last_update,
    TRY(CAST(trunc(fact.current_price_usd) * fact.exchange_rate AS DECIMAL(38, 18))
        + round(fact.current_price_usd % 1 * fact.exchange_rate, 18)) AS current_price_other_currency
FROM rated fact LEFT JOIN rated base ON base.id = fact.id AND base.run_id < fact.run_id
QUALIFY row_number() OVER (
    PARTITION BY fact.run_id, fact.id ORDER BY base.last_updated DESC, base.run_id DESC
) = 1
