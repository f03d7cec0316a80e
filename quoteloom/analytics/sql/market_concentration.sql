-- uses: scheduled_members
WITH ranked AS (
    SELECT *, market_cap / run_cap AS share, row_number() OVER by_cap AS place,
        sum(market_cap) OVER by_cap / run_cap AS share_so_far
    FROM scheduled_members
    WINDOW by_cap AS (PARTITION BY run_id ORDER BY market_cap DESC, id)
)
SELECT run_id, count(*) AS assets, arg_min(id, place) AS leader_id, max(share) AS leader_share,
    sum(share * share) AS concentration, min(place) FILTER (share_so_far >= 0.9) AS assets_for_90_pct
FROM ranked
GROUP BY run_id
