WITH yearly AS (
    SELECT measure, country, year, max(value) AS value FROM ({{long_series}}) WHERE isfinite(value) GROUP BY ALL
),
centred AS (SELECT *, median(value) OVER (PARTITION BY measure, country) AS series_median FROM yearly)
SELECT *, median(abs(value - series_median)) OVER w AS series_mad,
       0.6745 * (value - series_median) / series_mad AS score
FROM centred WINDOW w AS (PARTITION BY measure, country)
QUALIFY count(*) OVER w >= 5 AND series_mad > 0 AND abs(score) > 3.5
