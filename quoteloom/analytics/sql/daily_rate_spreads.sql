-- uses: instants
SELECT CAST(instant AS DATE) AS day, count(*) AS rates,
    min(spread) AS low_spread_pct, avg(spread) AS mean_spread_pct, max(spread) AS high_spread_pct
FROM (
    SELECT DISTINCT instant, compra, venta, 100 * (venta - compra) / venta AS spread
    FROM fx_quotes JOIN instants ON text = fecha_actualizacion
    WHERE moneda = 'USD' AND isfinite(compra) AND compra > 0 AND isfinite(venta) AND venta > 0
)
WHERE instant IS NOT NULL
GROUP BY ALL
