WITH served AS (
    SELECT as_of, dataset_name, max(snapshot_id) AS snapshot_id
    FROM (SELECT DISTINCT snapshot_id AS as_of FROM bronze_records)
    JOIN (SELECT DISTINCT dataset_name, snapshot_id FROM bronze_records) ON snapshot_id <= as_of GROUP BY ALL
),
series AS (
    SELECT * FROM ({{valid_records}}) JOIN served USING (dataset_name, snapshot_id) JOIN feeds USING (dataset_name)
)
SELECT * FROM ({{panel_features}})
