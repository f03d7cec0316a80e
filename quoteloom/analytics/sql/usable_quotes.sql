-- uses: dated_quotes
SELECT *, current_price AS price, CAST(last_updated AS DATE) AS day
FROM dated_quotes
WHERE id IS NOT NULL AND last_updated IS NOT NULL AND isfinite(current_price) AND current_price > 0
