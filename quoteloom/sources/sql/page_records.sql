-- The main fields of every market record. A quoted number keeps its quotes and so is no number.
-- uses: response_objects
SELECT run_id, page, position,
    object ->> 'id' AS id,
    object ->> 'symbol' AS symbol,
    object ->> 'name' AS name,
    object ->> 'image' AS image,
    TRY_CAST(CAST(object -> 'current_price' AS VARCHAR) AS DOUBLE) AS current_price,
    TRY_CAST(CAST(object -> 'market_cap' AS VARCHAR) AS DOUBLE) AS market_cap,
    TRY_CAST(CAST(object -> 'market_cap_rank' AS VARCHAR) AS INTEGER) AS market_cap_rank,
    TRY_CAST(CAST(object -> 'total_volume' AS VARCHAR) AS DOUBLE) AS total_volume,
    TRY_CAST(CAST(object -> 'circulating_supply' AS VARCHAR) AS DOUBLE) AS circulating_supply,
    TRY_CAST(CAST(object -> 'max_supply' AS VARCHAR) AS DOUBLE) AS max_supply,
    object ->> 'last_updated' AS last_updated
FROM response_objects
WHERE feed = 'market'
