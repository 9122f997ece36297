WITH reported AS ({{long_series}}),
series AS (
    SELECT '' AS as_of, * FROM reported
    UNION ALL SELECT '', 'deaths', country, max(year) + 1, NULL FROM reported GROUP BY country
)
SELECT country, year, is_aggregate_region, COLUMNS('_lag\d$'), COLUMNS('_rolling3$'), who_region,
       (year - (SELECT min(year) FROM reported)) / (SELECT nullif(max(year) - min(year), 0) FROM reported)
           AS year_normalized
FROM ({{panel_features}})
QUALIFY year = max(year) OVER (PARTITION BY country)
