-- uses: usable_quotes
SELECT *, lag(price) OVER (PARTITION BY id ORDER BY last_updated) AS previous_price
FROM (
    FROM usable_quotes
    QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY quote_id DESC) = 1
)
