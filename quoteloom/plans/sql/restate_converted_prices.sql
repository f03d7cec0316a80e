-- uses: quote_facts, convert_at_nearest_rate
SELECT run_id, given.id, given.last_updated,
    given.exchange_rate_date AS old_rate_date, best.exchange_rate_date AS new_rate_date,
    given.exchange_rate AS old_rate, best.exchange_rate AS new_rate,
    current_price_other_currency AS old_price_ars, price_ars AS new_price_ars
FROM quote_facts given JOIN convert_at_nearest_rate best USING (quote_id)
WHERE given.last_updated IS NOT NULL AND old_rate_date <> new_rate_date
