-- uses: rebuild_quote_history, load_quote_staging
SELECT * FROM rebuild_quote_history
WHERE run_id = (
    SELECT run_id FROM load_quote_staging GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1
)
