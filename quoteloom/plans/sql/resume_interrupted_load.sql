-- uses: valid_rates, quote_facts, append_tier_facts, first_sightings
SELECT run_id, CAST(1 AS BIGINT) AS rate_rows,
    (SELECT count(*) FROM quote_facts WHERE run_id = run.run_id) AS quote_rows,
    (SELECT count(*) FROM append_tier_facts WHERE run_id = run.run_id) AS tier_rows,
    (SELECT count(*) FROM first_sightings WHERE first_run_id = run.run_id) AS new_assets,
    CAST(0 AS BIGINT) AS staged_rows
FROM valid_rates run
