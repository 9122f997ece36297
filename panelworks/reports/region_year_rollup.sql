WITH figures AS (SELECT * FROM ({{calendar_lag_features}}) JOIN ({{reporting_places}}) USING (country)),
scoped AS (
    SELECT *, false AS is_total FROM figures UNION ALL SELECT * REPLACE ('ALL' AS who_region), true FROM figures
)
SELECT admin_level, who_region, year, is_total, count(DISTINCT country) AS place_count,
       sum(value) FILTER (measure = 'deaths') AS total_deaths,
       avg(value) FILTER (measure = 'death_rate_per_100k') AS mean_death_rate,
       avg(value) FILTER (measure = 'incidence_per_1000') AS mean_incidence,
       count(*) FILTER (measure = 'death_rate_per_100k' AND value < value_lag1) AS improving_places
FROM scoped GROUP BY ALL
