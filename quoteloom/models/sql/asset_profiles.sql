-- uses: ticks
SELECT id, ln(avg(market_cap)) AS log_cap, ln(avg(total_volume / market_cap)) AS log_turnover,
    ln(1 + avg(abs(price_change_percentage_24h))) AS log_move
FROM ticks
WHERE isfinite(price_change_percentage_24h)
    AND isfinite(market_cap) AND market_cap > 0 AND isfinite(total_volume) AND total_volume > 0
GROUP BY id
