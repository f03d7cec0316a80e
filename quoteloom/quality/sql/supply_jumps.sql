-- uses: ticks
SELECT id, last_updated, circulating_supply AS supply,
    lag(circulating_supply) OVER by_time AS previous_supply,
    supply / previous_supply - 1 AS supply_change, price / lag(price) OVER by_time - 1 AS price_change
FROM ticks
WHERE isfinite(circulating_supply) AND circulating_supply > 0
WINDOW by_time AS (PARTITION BY id ORDER BY last_updated)
QUALIFY abs(supply_change) >= 0.01
