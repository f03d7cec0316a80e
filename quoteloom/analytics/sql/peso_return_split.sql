-- uses: daily_returns, convert_at_nearest_rate
SELECT moves.id, day, day_return AS usd_return, today.exchange_rate / before.exchange_rate - 1 AS rate_return,
    (1 + usd_return) * (1 + rate_return) - 1 AS peso_return
FROM daily_returns moves
JOIN convert_at_nearest_rate today ON today.quote_id = moves.quote_id
JOIN convert_at_nearest_rate before ON before.quote_id = moves.quote_before
WHERE today.exchange_rate > 0 AND before.exchange_rate > 0
