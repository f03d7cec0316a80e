-- uses: page_records
SELECT * FROM page_records ANTI JOIN market_quotes USING (run_id)
