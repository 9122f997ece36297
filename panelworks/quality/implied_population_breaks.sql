WITH figures AS ({{yearly_figures}}),
populations AS (
    SELECT country, year, d.value / r.value * 100000 AS population FROM figures d JOIN figures r USING (country, year)
    WHERE d.measure = 'deaths' AND r.measure = 'death_rate_per_100k' AND d.value > 0 AND r.value > 0
)
SELECT p.*, b.population AS previous_population, p.population / b.population AS ratio
FROM populations p JOIN populations b ON b.country = p.country AND b.year = p.year - 1
WHERE ratio > 1.25 OR ratio < 0.8
