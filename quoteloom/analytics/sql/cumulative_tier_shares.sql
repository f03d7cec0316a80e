-- uses: scheduled_members
SELECT run_id, top_n, count(*) FILTER (market_cap_rank <= top_n) AS assets,
    sum(if(market_cap_rank <= top_n, market_cap, 0)) AS total_market_cap,
    total_market_cap / sum(market_cap) AS share
FROM (SELECT *, unnest([10, 20, 50, 100]) AS top_n FROM scheduled_members)
WHERE market_cap_rank BETWEEN 1 AND 100
GROUP BY run_id, top_n
