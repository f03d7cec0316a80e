-- uses: daily_returns
SELECT day, if(day_return > 0, 'gainer', 'loser') AS side,
    CAST(row_number() OVER (PARTITION BY day, side ORDER BY abs(day_return) DESC, id) AS INTEGER) AS place,
    id, price AS close_price, day_return
FROM daily_returns
WHERE day_return <> 0
QUALIFY place <= 10
