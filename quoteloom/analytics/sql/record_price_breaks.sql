-- uses: ticks
WITH standing AS (
    SELECT id, last_updated, price,
        max(greatest(price, if(isfinite(ath) AND ath > 0, ath, NULL))) OVER earlier AS high,
        min(least(price, if(isfinite(atl) AND atl > 0, atl, NULL))) OVER earlier AS low
    FROM ticks
    WINDOW earlier AS (PARTITION BY id ORDER BY last_updated ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
)
SELECT id, last_updated, if(price > high, 'high', 'low') AS kind, price,
    if(price > high, high, low) AS previous_record
FROM standing
WHERE price > high OR price < low
