WITH lines AS (
    SELECT measure, country, count(*) AS figures, max(year) AS last_year, regr_slope(ln(1 + value), year) AS slope,
           regr_intercept(ln(1 + value), year) AS intercept
    FROM ({{yearly_figures}}) GROUP BY ALL HAVING count(*) >= 3
)
SELECT measure, country, last_year + ahead AS forecast_year, figures, exp(slope) AS yearly_factor,
       greatest(exp(intercept + slope * forecast_year) - 1, 0) AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)
