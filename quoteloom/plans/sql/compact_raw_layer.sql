SELECT CAST(run_ts AS DATE) AS day, count(*) AS quote_rows, count(DISTINCT run_id) AS runs,
    count(DISTINCT id) AS assets, min(quote_id) AS first_quote_id, max(quote_id) AS last_quote_id
FROM market_quotes
GROUP BY ALL
