-- uses: rate_records
SELECT * FROM rate_records ANTI JOIN fx_quotes USING (run_id)
