WITH rates AS (
    SELECT country, year, max(death_rate_per_100k) AS rate FROM death_rate_series
    WHERE NOT isnan(death_rate_per_100k) GROUP BY ALL
)
SELECT *, lag(rate, 1) OVER w AS rate_lag1, lag(rate, 2) OVER w AS rate_lag2, lag(rate, 3) OVER w AS rate_lag3,
       avg(rate) FILTER (isfinite(rate)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rate_rolling3,
       nullif((rate / (rate_lag1 + 0) - 1) * 100, 'NaN') AS rate_yoy_pct,
       coalesce(rate_yoy_pct < 0, false)::BIGINT AS improving
FROM rates WINDOW w AS (PARTITION BY country ORDER BY year)
