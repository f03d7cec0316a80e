-- All tick-to-tick moves in order of size, per day and tier.
-- uses: ticks, rank_tiers
SELECT day, ranking, list_sort(list(abs(100 * (price / previous_price - 1)))) AS sorted
FROM ticks JOIN rank_tiers USING (quote_id)
WHERE previous_price IS NOT NULL
GROUP BY ALL
