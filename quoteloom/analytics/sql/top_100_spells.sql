WITH member_days AS (
    SELECT id, CAST(run_ts AS DATE) AS day, min(market_cap_rank) AS best_rank
    FROM market_quotes
    WHERE id IS NOT NULL AND market_cap_rank BETWEEN 1 AND 100
    GROUP BY ALL
), spells AS (
    SELECT id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, min(best_rank) AS best_rank
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY day) - row_number() OVER (PARTITION BY id ORDER BY day) AS spell
        FROM member_days
    )
    GROUP BY id, spell
)
SELECT *, (SELECT min(day) FROM member_days WHERE day > last_day) AS left_on FROM spells
