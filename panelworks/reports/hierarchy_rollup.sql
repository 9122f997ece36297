WITH RECURSIVE links AS (
    SELECT country, parent FROM places WHERE parent <> country AND parent IN (SELECT country FROM places)
),
belongs AS (
    SELECT country AS leaf, country FROM places WHERE country NOT IN (SELECT parent FROM links)
    UNION SELECT leaf, parent FROM belongs JOIN links USING (country)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY country) AS leaves FROM belongs)
SELECT s.country, year, leaves, count(*) AS reporting_leaves, sum(value) AS leaf_deaths
FROM sized s JOIN ({{deaths_figures}}) d ON d.country = s.leaf GROUP BY ALL
