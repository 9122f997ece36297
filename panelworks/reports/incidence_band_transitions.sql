WITH bands AS (
    SELECT country, year,
           CASE WHEN value = 0 THEN 0 WHEN value < 1 THEN 1 WHEN value < 10 THEN 2 WHEN value < 100 THEN 3 ELSE 4 END
               AS band
    FROM ({{yearly_figures}})
    WHERE measure = 'incidence_per_1000' AND country NOT IN (SELECT country FROM aggregate_names)
),
moves AS (
    SELECT coalesce(who_region, 'OTHER') AS who_region, a.band AS from_band, b.band AS to_band, count(*) AS transitions
    FROM bands a JOIN bands b USING (country) LEFT JOIN places USING (country) WHERE b.year = a.year + 1 GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY who_region, from_band) AS share FROM moves
