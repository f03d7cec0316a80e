-- uses: daily_returns, cap_weighted_index
SELECT id, count(*) AS days, regr_slope(day_return, index_return) AS beta,
    regr_intercept(day_return, index_return) AS alpha, pow(corr(day_return, index_return), 2) AS r_squared
FROM daily_returns JOIN cap_weighted_index USING (day)
GROUP BY id
HAVING count(*) >= 10 AND count(DISTINCT day_return) > 1 AND count(DISTINCT index_return) > 1
