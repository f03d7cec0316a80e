-- uses: usable_quotes
SELECT DISTINCT id, last_updated, current_price FROM usable_quotes
