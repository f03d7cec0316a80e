-- uses: ticks
SELECT id, tick.last_updated, base.last_updated AS base_time,
    100 * (tick.price / base.price - 1) AS observed_pct,
    if(isfinite(tick.price_change_percentage_24h), tick.price_change_percentage_24h, NULL) AS reported_pct,
    abs(observed_pct - reported_pct) > 1 AS disagrees
FROM ticks tick JOIN ticks base USING (id)
WHERE base.last_updated BETWEEN tick.last_updated - INTERVAL 25 HOUR AND tick.last_updated - INTERVAL 23 HOUR
QUALIFY row_number() OVER (
    PARTITION BY tick.quote_id
    ORDER BY abs(epoch_us(base.last_updated + INTERVAL 24 HOUR) - epoch_us(tick.last_updated)), base_time
) = 1
