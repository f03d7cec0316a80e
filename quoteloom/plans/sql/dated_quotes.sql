-- The landed quotes with their time texts as instants.
-- uses: instants
SELECT quotes.* REPLACE (
    updated.instant AS last_updated, high.instant AS ath_date, low.instant AS atl_date
)
FROM market_quotes quotes
LEFT JOIN instants updated ON updated.text = quotes.last_updated
LEFT JOIN instants high ON high.text = quotes.ath_date
LEFT JOIN instants low ON low.text = quotes.atl_date
