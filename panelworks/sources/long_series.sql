SELECT 'deaths' AS measure, country, year, deaths AS value FROM deaths_series
UNION ALL SELECT 'death_rate_per_100k', country, year, death_rate_per_100k FROM death_rate_series
UNION ALL SELECT 'incidence_per_1000', country, year, incidence_per_1000 FROM incidence_series
