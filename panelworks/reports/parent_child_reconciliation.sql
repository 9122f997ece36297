WITH deaths AS ({{deaths_figures}}),
links AS (
    SELECT p.country, c.country AS child, count(*) OVER (PARTITION BY p.country) AS children
    FROM places p JOIN places c ON c.parent = p.country AND c.country <> p.country
),
sums AS (
    SELECT l.country, year, children, count(*) AS reporting_children, sum(value) AS children_deaths
    FROM links l JOIN deaths d ON d.country = l.child GROUP BY ALL
)
SELECT sums.*, value AS own_deaths,
       CASE WHEN value IS NULL THEN 'no_own_figure' WHEN reporting_children < children THEN 'incomplete'
           WHEN abs(value - children_deaths) > 0.5 THEN 'mismatch' ELSE 'ok' END AS status
FROM sums LEFT JOIN deaths USING (country, year)
