-- uses: dated_quotes
WITH moments AS (
    SELECT id, last_updated, count(*) AS polls,
        last_updated > lag(last_updated) OVER (PARTITION BY id ORDER BY last_updated)
            + INTERVAL 30 MINUTE AS is_new
    FROM dated_quotes
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
    GROUP BY id, last_updated
)
SELECT id, min(last_updated) AS first_quote, max(last_updated) AS last_quote,
    CAST(sum(polls) AS BIGINT) AS polls
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY last_updated) AS breaks FROM moments)
GROUP BY id, breaks
