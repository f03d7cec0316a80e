-- uses: closes, rank_tiers
SELECT *, total_volume / nullif(total_market_cap, 0) AS turnover
FROM (
    SELECT day, coalesce(ranking, 'ALL') AS ranking, count(*) AS assets,
        count(*) FILTER (isfinite(move) AND move > 0) AS rising,
        count(*) FILTER (isfinite(move) AND move < 0) AS falling,
        sum(total_volume) FILTER (isfinite(total_volume)) AS total_volume,
        sum(market_cap) FILTER (isfinite(market_cap)) AS total_market_cap
    FROM (SELECT *, price_change_percentage_24h AS move FROM closes) JOIN rank_tiers USING (quote_id)
    GROUP BY day, ROLLUP (ranking)
)
