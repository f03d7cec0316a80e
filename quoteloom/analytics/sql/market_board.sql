-- uses: quote_facts, first_sightings, rank_tiers
SELECT id, assets.symbol, assets.name, run_id, last_updated, current_price_usd, current_price_other_currency,
    price_change_percentage_since_last_update, market_cap_short_number, ranking
FROM quote_facts JOIN first_sightings assets USING (id) JOIN rank_tiers USING (quote_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, run_id DESC) = 1
