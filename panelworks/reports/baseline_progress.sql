WITH figures AS ({{yearly_figures}}),
changes AS (
    SELECT measure, country, b.value AS baseline_value, f.year AS latest_year, f.value AS latest_value,
           (f.value / b.value - 1) * 100 AS change_pct,
           (pow(f.value / b.value, 1 / (f.year - 2015)) - 1) * 100 AS annual_change_pct
    FROM figures b JOIN figures f USING (measure, country) WHERE b.year = 2015 AND b.value > 0 AND f.year > 2015
)
SELECT c.*, w.change_pct AS world_change_pct
FROM changes c LEFT JOIN changes w ON w.country = 'World' AND w.measure = c.measure AND w.latest_year = c.latest_year
QUALIFY c.latest_year = max(c.latest_year) OVER (PARTITION BY c.measure, c.country)
