-- uses: page_records
SELECT run_id,
    CASE
        WHEN market_cap_rank BETWEEN 1 AND 10 THEN 'TOP 10'
        WHEN market_cap_rank BETWEEN 11 AND 20 THEN 'TOP 10-20'
        WHEN market_cap_rank BETWEEN 21 AND 50 THEN 'TOP 20-50'
        WHEN market_cap_rank BETWEEN 51 AND 100 THEN 'TOP 50-100'
        ELSE 'TOP +100'
    END AS ranking,
    count(*) AS records,
    max(TRY_CAST(last_updated AS TIMESTAMPTZ) AT TIME ZONE 'UTC') FILTER (
        regexp_full_match(last_updated, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
    ) AS rank_date,
    CAST(sum(TRY_CAST(trunc(market_cap) AS BIGINT)) AS DECIMAL(38, 2)) AS total_market_cap
FROM page_records
GROUP BY ALL
