-- The rate records of the runs that ask for the supported pair.
-- uses: response_objects
SELECT run_id, position,
    object ->> 'moneda' AS moneda,
    TRY_CAST(CAST(object -> 'compra' AS VARCHAR) AS DOUBLE) AS compra,
    TRY_CAST(CAST(object -> 'venta' AS VARCHAR) AS DOUBLE) AS venta,
    object ->> 'fechaActualizacion' AS fecha_actualizacion,
    object ->> '$.origen.mesa' AS origen_mesa,
    TRY_CAST(CAST(object -> '$.origen.plazo' AS VARCHAR) AS INTEGER) AS origen_plazo
FROM response_objects JOIN poll_runs USING (run_id)
WHERE feed = 'fx' AND source_currency = 'USD' AND target_currency = 'ARS'
