WITH rates AS (
    SELECT *, max(year) OVER (PARTITION BY country) AS final_year,
           count(*) FILTER ((value < value_lag1) IS NOT TRUE) OVER (PARTITION BY country ORDER BY year) AS setbacks
    FROM ({{calendar_lag_features}}) WHERE measure = 'death_rate_per_100k'
)
SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS streak_years,
       arg_min(value_lag1, year) AS rate_before, arg_max(value, year) AS rate_after, max(year) = final_year AS ongoing
FROM rates WHERE value < value_lag1 GROUP BY country, setbacks, final_year
