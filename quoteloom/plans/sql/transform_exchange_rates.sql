-- uses: valid_rates
SELECT run_id, 'ok' AS outcome,
    'USD' AS source_currency_id, 'US Dollar' AS source_currency_name,
    'ARS' AS target_currency_id, 'Argentine Peso' AS target_currency_name,
    exchange_rate, exchange_rate_date
FROM valid_rates
UNION ALL BY NAME
SELECT run_id, if(count(*) > 1, 'row_count', 'wrong_currency') AS outcome
FROM fx_quotes ANTI JOIN valid_rates USING (run_id)
GROUP BY run_id
