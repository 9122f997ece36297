-- Every point that a feed ever had, in each of the feed's snapshots, with a null value where it was absent.
WITH published AS (
    SELECT dataset_name, snapshot_id, country, year, arg_max(value, record_no) AS value
    FROM ({{valid_records}}) GROUP BY ALL
)
SELECT *, lag(snapshot_id) OVER w AS previous_snapshot_id, lead(snapshot_id) OVER w AS next_snapshot_id,
       lag(value) OVER w AS old_value
FROM (SELECT DISTINCT dataset_name, country, year FROM published)
JOIN (SELECT DISTINCT dataset_name, snapshot_id FROM bronze_records) USING (dataset_name)
LEFT JOIN published USING (dataset_name, snapshot_id, country, year)
WINDOW w AS (PARTITION BY dataset_name, country, year ORDER BY snapshot_id)
