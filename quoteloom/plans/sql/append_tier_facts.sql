-- uses: load_quote_staging, rank_tiers
SELECT run_id, ranking, max(last_updated) AS rank_date, sum(market_cap) AS total_market_cap
FROM load_quote_staging JOIN rank_tiers USING (quote_id)
GROUP BY ALL
