WITH ranked AS (
    SELECT admin_level, who_region, year, (row_number() OVER (w ORDER BY value DESC, country))::INT AS burden_rank,
           country, value AS deaths, value / sum(value) OVER w AS share
    FROM ({{yearly_figures}}) JOIN ({{reporting_places}}) USING (country) WHERE measure = 'deaths' AND value > 0
    WINDOW w AS (PARTITION BY admin_level, who_region, year)
)
SELECT r.*, b.burden_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.country = r.country AND b.year = r.year - 1 WHERE r.burden_rank <= 10
