WITH RECURSIVE rates AS (
    SELECT country, year, value AS rate, lag(year) OVER (PARTITION BY country ORDER BY year) AS year_before
    FROM ({{yearly_figures}}) WHERE measure = 'death_rate_per_100k'
),
smoothed AS (
    SELECT country, year, rate, rate AS level, 0::DOUBLE AS trend FROM rates WHERE year_before IS NULL
    UNION ALL
    SELECT r.country, r.year, r.rate, 0.5 * r.rate + 0.5 * (s.level + (r.year - s.year) * s.trend) AS new_level,
           0.2 * (new_level - s.level) / (r.year - s.year) + 0.8 * s.trend
    FROM smoothed s JOIN rates r ON r.country = s.country AND r.year_before = s.year
)
SELECT *, greatest(level + trend, 0) AS next_year_rate FROM smoothed
