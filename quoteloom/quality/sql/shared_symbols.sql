SELECT translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ticker,
    id, count(*) OVER (PARTITION BY ticker) AS assets,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY market_cap DESC, id) AS INTEGER) AS place,
    market_cap
FROM (
    SELECT id, symbol, if(isfinite(market_cap), market_cap, NULL) AS market_cap
    FROM market_quotes
    WHERE id IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, quote_id DESC) = 1
)
WHERE ticker <> ''
QUALIFY assets > 1
