SELECT country, year, deaths, death_rate_per_100k, incidence_per_1000, COLUMNS('_rolling3$') FROM ({{gold_features}})
