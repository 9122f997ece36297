SELECT *, (year - min(year) OVER ()) / nullif(max(year) OVER () - min(year) OVER (), 0) AS year_normalized
FROM ({{long_series}})
