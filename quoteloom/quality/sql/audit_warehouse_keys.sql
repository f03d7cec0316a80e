SELECT 'repeated_asset' AS problem, id AS subject, CAST(NULL AS TIMESTAMP) AS conflict_at,
    count(*) AS affected_rows
FROM stored_assets GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'unknown_asset', id, NULL, count(*) FROM stored_quotes ANTI JOIN stored_assets USING (id) GROUP BY id
UNION ALL
SELECT 'unknown_currency', currency_id, NULL,
    (SELECT count(*) FROM stored_rates WHERE currency_id IN (source_currency_id, target_currency_id))
FROM (SELECT DISTINCT unnest([source_currency_id, target_currency_id]) AS currency_id FROM stored_rates)
ANTI JOIN stored_currencies USING (currency_id)
UNION ALL
SELECT 'conflicting_price', id, last_updated, count(*)
FROM stored_quotes
WHERE id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY id, last_updated HAVING count(DISTINCT current_price_usd) > 1
UNION ALL
SELECT 'conflicting_rate', source_currency_id || '/' || target_currency_id, exchange_rate_date, count(*)
FROM stored_rates
WHERE exchange_rate_date IS NOT NULL
GROUP BY source_currency_id, target_currency_id, exchange_rate_date HAVING count(DISTINCT exchange_rate) > 1
