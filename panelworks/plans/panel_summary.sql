SELECT count(*) AS row_count, 22 AS column_count, count(DISTINCT country) AS country_count,
       min(year) AS min_year, max(year) AS max_year
FROM deaths_series FULL JOIN death_rate_series USING (country, year) FULL JOIN incidence_series USING (country, year)
