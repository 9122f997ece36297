WITH newest AS (SELECT dataset_name, max(snapshot_id) AS snapshot_id FROM ({{snapshot_forms}}) GROUP BY ALL),
cells AS (
    SELECT measure, entity, raw_year, raw_value
    FROM ({{bronze_consolidate}}) JOIN newest USING (dataset_name, snapshot_id) JOIN feeds USING (dataset_name)
    WHERE measure IN ('deaths', 'death_rate_per_100k', 'incidence_per_1000')
),
series AS (SELECT '' AS as_of, * FROM ({{typed_cells}}) WHERE year IS NOT NULL AND value IS NOT NULL)
SELECT measure AS table_name, country, year,
       CASE WHEN measure = 'deaths' THEN value END AS deaths,
       CASE WHEN measure = 'death_rate_per_100k' THEN value END AS death_rate_per_100k,
       CASE WHEN measure = 'incidence_per_1000' THEN value END AS incidence_per_1000,
       country IN (SELECT country FROM aggregate_names) AS is_aggregate_region
FROM series
UNION ALL
SELECT 'features', country, year, deaths, death_rate_per_100k, incidence_per_1000, is_aggregate_region
FROM ({{panel_features}})
