WITH RECURSIVE reported AS (
    SELECT country, parent, year, value, sum(value) OVER w AS total, count(*) OVER w AS siblings
    FROM places JOIN ({{deaths_figures}}) USING (country) WINDOW w AS (PARTITION BY parent, year)
),
allocated AS (
    SELECT country, year, country AS root_country, 0 AS depth, value AS reported_deaths, value AS adjusted_deaths
    FROM reported WHERE parent IS NULL
    UNION ALL
    SELECT r.country, r.year, root_country, depth + 1, value,
           adjusted_deaths * CASE WHEN total = 0 THEN 1 / siblings ELSE value / total END
    FROM allocated a JOIN reported r ON r.parent = a.country AND r.year = a.year
)
SELECT * FROM allocated
