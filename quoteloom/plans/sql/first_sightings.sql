-- uses: load_quote_staging
SELECT id, symbol, name, image, run_id AS first_run_id
FROM load_quote_staging
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id, quote_id) = 1
