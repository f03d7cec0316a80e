-- uses: page_records
WITH fetched AS (
    SELECT run_id, id, if(isfinite(current_price), current_price, NULL) AS price
    FROM page_records SEMI JOIN market_quotes USING (run_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY page, position) = 1
), landed AS (
    SELECT run_id, id, if(isfinite(current_price), current_price, NULL) AS price
    FROM market_quotes SEMI JOIN fetched USING (run_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY quote_id) = 1
)
SELECT run_id,
    count(*) FILTER (landed.id = fetched.id AND landed.price IS NOT DISTINCT FROM fetched.price) AS unchanged,
    count(*) FILTER (landed.id = fetched.id AND landed.price IS DISTINCT FROM fetched.price) AS repriced,
    count(*) FILTER (fetched.id IS NULL) AS only_landed,
    count(*) FILTER (landed.id IS NULL) AS only_fetched
FROM landed FULL JOIN fetched USING (run_id, id)
GROUP BY run_id
