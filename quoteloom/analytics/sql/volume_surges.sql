-- uses: closes
SELECT id, day, total_volume AS volume, median(total_volume) OVER week_before AS usual_volume,
    volume / usual_volume AS ratio
FROM closes
WHERE isfinite(total_volume) AND total_volume > 0
WINDOW week_before AS (PARTITION BY id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week_before >= 3 AND volume >= 2 * usual_volume
