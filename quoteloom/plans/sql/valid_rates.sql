-- uses: instants
SELECT run_id, TRY_CAST(CAST(venta AS VARCHAR) AS DECIMAL(16, 2)) AS exchange_rate,
    instant AS exchange_rate_date
FROM fx_quotes LEFT JOIN instants ON text = fecha_actualizacion
QUALIFY count(*) OVER (PARTITION BY run_id) = 1 AND moneda = 'USD'
