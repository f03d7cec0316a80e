WITH asked AS (
    SELECT DISTINCT unnest([source_currency, target_currency]) AS currency_id FROM poll_runs
), names (code, name) AS (
    VALUES ('ARS', 'Argentine Peso'), ('AUD', 'Australian Dollar'), ('BRL', 'Brazilian Real'),
        ('CAD', 'Canadian Dollar'), ('CHF', 'Swiss Franc'), ('CNY', 'Chinese Yuan'), ('EUR', 'Euro'),
        ('GBP', 'British Pound'), ('JPY', 'Japanese Yen'), ('MXN', 'Mexican Peso'), ('USD', 'US Dollar')
)
SELECT currency_id, currency_name, false AS is_new FROM stored_currencies
UNION ALL
SELECT currency_id, coalesce(name, 'Unknown currency'), true
FROM asked ANTI JOIN stored_currencies USING (currency_id)
LEFT JOIN names ON code = regexp_replace(upper(currency_id), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
WHERE currency_id IS NOT NULL
