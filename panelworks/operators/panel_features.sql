-- The feature table of each `as_of` in `series`.
WITH known AS (SELECT as_of, measure, country, year, CASE WHEN NOT isnan(value) THEN value END AS value FROM series),
d AS (SELECT as_of, country, year, value AS deaths FROM known WHERE measure = 'deaths'),
r AS (SELECT as_of, country, year, value AS rate FROM known WHERE measure = 'death_rate_per_100k'),
i AS (SELECT as_of, country, year, value AS incidence FROM known WHERE measure = 'incidence_per_1000'),
joined AS (SELECT * FROM d FULL JOIN r USING (as_of, country, year) FULL JOIN i USING (as_of, country, year)),
lagged AS (
    SELECT as_of, country, year, deaths, country IN (SELECT country FROM aggregate_names) AS is_aggregate_region,
           rate AS death_rate_per_100k, incidence AS incidence_per_1000,
           lag(rate, 1) OVER w AS death_rate_per_100k_lag1,
           lag(rate, 2) OVER w AS death_rate_per_100k_lag2,
           lag(rate, 3) OVER w AS death_rate_per_100k_lag3,
           lag(deaths, 1) OVER w AS deaths_lag1,
           lag(deaths, 2) OVER w AS deaths_lag2,
           lag(deaths, 3) OVER w AS deaths_lag3,
           lag(incidence, 1) OVER w AS incidence_per_1000_lag1,
           lag(incidence, 2) OVER w AS incidence_per_1000_lag2,
           lag(incidence, 3) OVER w AS incidence_per_1000_lag3,
           avg(rate) FILTER (isfinite(rate)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
               AS death_rate_per_100k_rolling3,
           avg(deaths) FILTER (isfinite(deaths)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS deaths_rolling3
    FROM joined
    WINDOW w AS (
        PARTITION BY as_of, country ORDER BY year, deaths NULLS FIRST, rate NULLS FIRST, incidence NULLS FIRST
    )
)
-- Adding 0 turns a negative zero into a plain one, so that an infinite change takes the value's sign.
SELECT lagged.*,
       nullif((death_rate_per_100k / (death_rate_per_100k_lag1 + 0) - 1) * 100, 'NaN') AS death_rate_per_100k_yoy_pct,
       nullif((deaths / (deaths_lag1 + 0) - 1) * 100, 'NaN') AS deaths_yoy_pct,
       coalesce(who_region, 'OTHER') AS who_region,
       (year - min(year) OVER panel) / nullif(max(year) OVER panel - min(year) OVER panel, 0) AS year_normalized,
       coalesce(death_rate_per_100k_yoy_pct < 0, false)::BIGINT AS improving
FROM lagged LEFT JOIN places USING (country)
WINDOW panel AS (PARTITION BY as_of)
