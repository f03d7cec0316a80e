-- A cast of text rounds half-up; a tie after an even digit is cut off instead.
WITH texts AS (
    SELECT quote_id, CAST(COLUMNS([
        'current_price', 'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h',
        'market_cap_change_24h', 'market_cap_change_percentage_24h', 'ath', 'ath_change_percentage',
        'atl', 'atl_change_percentage'
    ]) AS VARCHAR)
    FROM market_quotes
), plain AS (
    SELECT quote_id, coalesce(
        CAST(TRY_CAST(COLUMNS(* EXCLUDE quote_id) AS DECIMAL(38, 36)) AS VARCHAR),
        COLUMNS(* EXCLUDE quote_id) || ''
    ) AS '\0'
    FROM texts
), decimals AS (
    SELECT quote_id, TRY_CAST(
        regexp_replace(COLUMNS(* EXCLUDE quote_id), '(\.\d{17}[02468])50*$', '\1') AS DECIMAL(38, 18)
    )
    FROM plain
)
SELECT quote_id, run_id, id, decimals.* EXCLUDE quote_id,
    TRY_CAST(trunc(COLUMNS([
        'market_cap', 'fully_diluted_valuation', 'total_volume',
        'circulating_supply', 'total_supply', 'max_supply'
    ])) AS BIGINT)
FROM market_quotes JOIN decimals USING (quote_id)
