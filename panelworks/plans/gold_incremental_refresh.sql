WITH states AS (
    SELECT 'new' AS as_of, dataset_name, max(snapshot_id) AS snapshot_id FROM bronze_records GROUP BY ALL
    UNION ALL
    SELECT 'old', dataset_name, max(snapshot_id) FROM bronze_records
    WHERE snapshot_id < (SELECT max(snapshot_id) FROM bronze_records) GROUP BY ALL
),
series AS (
    SELECT as_of, measure, country, year, value
    FROM ({{valid_records}}) JOIN states USING (dataset_name, snapshot_id) JOIN feeds USING (dataset_name)
    WHERE measure IN ('deaths', 'death_rate_per_100k', 'incidence_per_1000')
),
changed AS (
    SELECT country FROM series GROUP BY country, measure, year, value
    HAVING count(*) FILTER (as_of = 'new') <> count(*) FILTER (as_of = 'old')
)
SELECT * EXCLUDE (as_of), country IN (SELECT country FROM changed) AS refreshed
FROM ({{panel_features}}) WHERE as_of = 'new'
