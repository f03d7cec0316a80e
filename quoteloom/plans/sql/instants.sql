-- Every readable time text in the landed tables, and the UTC instant that it names.
WITH texts AS (
    SELECT unnest([last_updated, ath_date, atl_date]) AS text FROM market_quotes
    UNION
    SELECT fecha_actualizacion FROM fx_quotes
)
SELECT text, TRY_CAST(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS instant
FROM texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
