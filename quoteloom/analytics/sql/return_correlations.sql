-- uses: daily_returns
SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared_days, corr(a.day_return, b.day_return) AS correlation
FROM daily_returns a JOIN daily_returns b ON a.day = b.day AND a.id < b.id
GROUP BY ALL
HAVING shared_days >= 14 AND correlation >= 0.9
    AND min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return)
