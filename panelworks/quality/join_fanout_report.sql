WITH per_measure AS (
    SELECT country, year, measure, count(*) AS n, count(DISTINCT value) FILTER (NOT isnan(value)) AS variants
    FROM ({{long_series}}) GROUP BY ALL
)
SELECT country, year, coalesce(max(n) FILTER (measure = 'deaths'), 0) AS deaths_rows,
       coalesce(max(n) FILTER (measure = 'death_rate_per_100k'), 0) AS death_rate_rows,
       coalesce(max(n) FILTER (measure = 'incidence_per_1000'), 0) AS incidence_rows,
       product(n)::BIGINT AS joined_rows, max(variants) > 1 AS conflicting
FROM per_measure GROUP BY country, year HAVING max(n) > 1
