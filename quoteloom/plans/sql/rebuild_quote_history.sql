-- uses: quote_facts
SELECT run_id, id, last_updated, current_price_usd,
    price_change_since_last_update, price_change_percentage_since_last_update,
    current_price_other_currency, 'ARS' AS other_currency,
    market_cap, market_cap_short_number, market_cap_rank
FROM quote_facts
