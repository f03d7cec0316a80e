-- uses: page_records
SELECT run_id, (page - 1) * least(total_extract, 250) + position AS place,
    id, symbol, current_price, market_cap, market_cap_rank
FROM page_records JOIN poll_runs USING (run_id)
WHERE position <= least(total_extract, 250) AND place BETWEEN 1 AND total_extract
