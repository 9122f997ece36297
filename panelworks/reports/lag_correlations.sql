WITH logs AS (SELECT measure, country, year, ln(1 + value) AS z FROM ({{yearly_figures}}))
SELECT coalesce(who_region, 'OTHER') AS who_region, b.measure, (r.year - b.year)::INT AS lag_years, count(*) AS pairs,
       CASE WHEN count(DISTINCT r.z) > 1 AND count(DISTINCT b.z) > 1 THEN corr(r.z, b.z) END AS correlation
FROM logs r JOIN logs b USING (country) LEFT JOIN places USING (country)
WHERE r.measure = 'death_rate_per_100k' AND r.year - b.year BETWEEN 1 AND 3 GROUP BY ALL
