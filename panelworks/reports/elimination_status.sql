WITH incidence AS (SELECT * FROM ({{yearly_figures}}) WHERE measure = 'incidence_per_1000'),
latest AS (SELECT country, max(year) AS latest_year FROM incidence GROUP BY country),
zeros AS (
    SELECT country, year, latest_year, row_number() OVER (PARTITION BY country ORDER BY year DESC) AS from_end
    FROM incidence JOIN latest USING (country) WHERE value = 0
)
SELECT country, min(year) AS first_zero_year, latest_year,
       count(*) FILTER (from_end = latest_year - year + 1) AS zero_years,
       CASE WHEN zero_years = 0 THEN 'returned' WHEN zero_years < 3 THEN 'interrupted' ELSE 'eliminated' END AS status
FROM zeros WHERE country NOT IN (SELECT country FROM aggregate_names) GROUP BY country, latest_year
