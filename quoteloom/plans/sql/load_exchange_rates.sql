-- uses: valid_rates
WITH facts AS (
    SELECT * FROM stored_rates
    UNION ALL BY NAME
    SELECT *, 'USD' AS source_currency_id, 'ARS' AS target_currency_id FROM valid_rates
), currencies AS (
    SELECT currency_id, currency_name FROM stored_currencies
    UNION ALL
    SELECT * FROM (VALUES ('USD', 'US Dollar'), ('ARS', 'Argentine Peso')) pair (currency_id, name)
    ANTI JOIN stored_currencies USING (currency_id)
    WHERE EXISTS (FROM valid_rates)
)
SELECT run_id,
    source_currency_id, source.currency_name AS source_currency_name,
    target_currency_id, target.currency_name AS target_currency_name,
    exchange_rate, exchange_rate_date
FROM facts
LEFT JOIN currencies source ON source.currency_id = source_currency_id
LEFT JOIN currencies target ON target.currency_id = target_currency_id
