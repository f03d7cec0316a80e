-- uses: dated_quotes, instants
WITH rates AS (
    SELECT run_id, instant AS rate_time, venta AS rate
    FROM fx_quotes JOIN instants ON text = fecha_actualizacion
    WHERE moneda = 'USD' AND isfinite(venta) AND venta > 0
)
SELECT quote_id, id, last_updated, rate_time, rate, current_price * rate AS price_ars
FROM dated_quotes
LEFT JOIN rates ON rate_time BETWEEN last_updated - INTERVAL 10 MINUTE AND last_updated + INTERVAL 10 MINUTE
WHERE last_updated IS NOT NULL AND isfinite(current_price)
QUALIFY row_number() OVER (
    PARTITION BY quote_id
    ORDER BY abs(epoch_us(last_updated) - epoch_us(rate_time)), rate_time, rates.run_id, rate
) = 1
