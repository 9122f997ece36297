SELECT measure, country, lag(year) OVER (PARTITION BY measure, country ORDER BY year) + 1 AS gap_start,
       year - 1 AS gap_end, gap_end - gap_start + 1 AS missing_years
FROM ({{long_series}}) WHERE NOT isnan(value) QUALIFY missing_years > 0
