SELECT measure, country, year, max(value) AS value FROM ({{long_series}})
WHERE isfinite(value) AND value >= 0 GROUP BY ALL
