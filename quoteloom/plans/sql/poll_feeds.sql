-- uses: classified_responses
WITH answers AS (
    SELECT DISTINCT feed, run_id, coalesce(page, 1) AS page, status, strlen(body) AS body_bytes,
        outcome = 'ok' AS usable,
        dense_rank() OVER (PARTITION BY feed, run_id, page ORDER BY response_id) AS attempt
    FROM classified_responses
), wanted AS (
    SELECT 'market' AS feed, run_id,
        CAST(unnest(generate_series(1, CAST(ceil(total_extract / 250) AS BIGINT))) AS INTEGER) AS page
    FROM poll_runs ANTI JOIN market_quotes USING (run_id)
    UNION ALL
    SELECT 'fx', run_id, 1
    FROM poll_runs ANTI JOIN fx_quotes USING (run_id)
    WHERE source_currency = 'USD' AND target_currency = 'ARS'
), answered AS (
    FROM wanted JOIN answers USING (feed, run_id, page) WHERE attempt = 1 AND usable
), requests AS (
    SELECT *, 1 AS attempt FROM wanted
    UNION ALL
    SELECT *, 2 FROM wanted ANTI JOIN answered USING (feed, run_id)
)
SELECT requests.*, status, body_bytes, coalesce(usable, false) AS usable
FROM requests LEFT JOIN answers USING (feed, run_id, page, attempt)
