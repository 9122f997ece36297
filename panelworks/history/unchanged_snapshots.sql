WITH contents AS (
    SELECT dataset_name, snapshot_id, count(*) AS record_count,
           list_sort(list([entity, code, raw_year, raw_value])) AS content
    FROM bronze_records GROUP BY ALL
)
SELECT dataset_name, snapshot_id, record_count,
       min(snapshot_id) OVER (PARTITION BY dataset_name, content) AS first_equal_snapshot_id,
       content IS NOT DISTINCT FROM lag(content) OVER (PARTITION BY dataset_name ORDER BY snapshot_id)
           AS same_as_previous
FROM contents
