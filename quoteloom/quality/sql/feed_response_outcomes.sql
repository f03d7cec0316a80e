-- uses: classified_responses
SELECT feed, CAST(run_ts AS DATE) AS day, outcome, count(DISTINCT response_id) AS responses,
    count(DISTINCT run_id) AS runs, count(*) - count(DISTINCT response_id) AS redelivered
FROM classified_responses
GROUP BY ALL
