WITH ranked AS (
    SELECT admin_level, year, value, row_number() OVER (w ORDER BY value DESC, country) AS place,
           sum(value) OVER (w ORDER BY value DESC, country) AS reached, sum(value) OVER w AS total
    FROM ({{yearly_figures}}) JOIN ({{reporting_places}}) USING (country) WHERE measure = 'deaths'
    WINDOW w AS (PARTITION BY admin_level, year)
)
SELECT admin_level, year, count(*) AS place_count, sum(value) AS total_deaths,
       min(place) FILTER (2 * reached >= total) AS places_for_half,
       min(place) FILTER (5 * reached >= 4 * total) AS places_for_four_fifths,
       sum(reached - place * value) / (count(*) * sum(value)) AS gini
FROM ranked WHERE total > 0 GROUP BY admin_level, year
