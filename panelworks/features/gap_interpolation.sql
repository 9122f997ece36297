WITH figures AS ({{yearly_figures}}),
spans AS (SELECT measure, country, min(year) AS first_year, max(year) AS last_year FROM figures GROUP BY ALL),
years AS (SELECT measure, country, unnest(generate_series(first_year, last_year)) AS year FROM spans)
SELECT y.*, y.year - a.year AS years_since_report, a.value AS carried_value,
       a.value + coalesce((b.value - a.value) * (y.year - a.year) / nullif(b.year - a.year, 0), 0) AS interpolated_value
FROM years y
ASOF JOIN figures a ON a.measure = y.measure AND a.country = y.country AND y.year >= a.year
ASOF JOIN figures b ON b.measure = y.measure AND b.country = y.country AND y.year <= b.year
