-- uses: valid_rates
WITH counts AS (
    SELECT *, run_id IN (SELECT run_id FROM valid_rates) AS is_valid,
        (SELECT count(DISTINCT response_id) FROM market_pages WHERE run_id = run.run_id) AS responses,
        (SELECT count(DISTINCT response_id) FROM market_pages
            WHERE run_id = run.run_id AND status IS DISTINCT FROM 200) AS failed_responses,
        (SELECT count(*) FROM market_quotes WHERE run_id = run.run_id) AS landed_quotes,
        (SELECT count(*) FROM fx_quotes WHERE run_id = run.run_id) AS landed_rates
    FROM poll_runs run
)
SELECT run_id, responses, failed_responses, landed_quotes, landed_rates,
    if(is_valid, landed_quotes, 0) AS staged_quotes,
    CASE
        WHEN (source_currency = 'USD' AND target_currency = 'ARS') IS NOT TRUE THEN 'unsupported_pair'
        WHEN landed_rates = 0 THEN 'no_rate'
        WHEN NOT is_valid THEN 'invalid_rate'
        WHEN landed_quotes = 0 THEN 'no_quotes'
        ELSE 'loaded'
    END AS outcome
FROM counts
