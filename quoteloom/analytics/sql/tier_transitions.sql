-- uses: closes, rank_tiers
SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT id) AS assets,
    count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS share
FROM (
    SELECT id, lag(ranking) OVER (PARTITION BY id ORDER BY day) AS from_tier, ranking AS to_tier
    FROM closes JOIN rank_tiers USING (quote_id)
)
WHERE from_tier IS NOT NULL
GROUP BY from_tier, to_tier
