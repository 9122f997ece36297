WITH cases AS (
    SELECT * FROM ({{calendar_lag_features}}) WHERE measure = 'death_rate_per_100k' AND value_lag1 IS NOT NULL
),
misses AS (
    SELECT 'last_value' AS method, country, year, value, value_lag1 - value AS miss FROM cases
    UNION ALL SELECT 'trailing_mean', country, year, value, value_rolling3 - value FROM cases
)
SELECT method, coalesce(who_region, 'OTHER') AS who_region, year, count(*) AS cases, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, sum(abs(miss)) / nullif(sum(value), 0) AS wape
FROM misses LEFT JOIN places USING (country) GROUP BY ALL
