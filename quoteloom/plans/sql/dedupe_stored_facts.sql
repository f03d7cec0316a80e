SELECT * EXCLUDE load_date, min(load_date) AS load_date, count(*) AS copies
FROM stored_quotes
GROUP BY ALL
