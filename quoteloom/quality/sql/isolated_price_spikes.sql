-- uses: ticks
SELECT id, last_updated, quote_id, if(price > previous_price, 'up', 'down') AS direction, price,
    previous_price, lead(price) OVER (PARTITION BY id ORDER BY last_updated) AS next_price
FROM ticks
QUALIFY (price >= 2 * previous_price AND price >= 2 * next_price)
    OR (price <= previous_price / 2 AND price <= next_price / 2)
