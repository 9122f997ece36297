SELECT dataset_name, snapshot_id, count(*) AS rows_read, count(*) - count(year) AS bad_year,
       count(*) - count(value) AS bad_value, count(*) FILTER (year IS NULL OR value IS NULL) AS rows_dropped,
       rows_read - rows_dropped AS rows_kept,
       count(value) FILTER (year IS NOT NULL AND country IN (SELECT country FROM aggregate_names)) AS aggregate_rows
FROM ({{typed_records}}) GROUP BY dataset_name, snapshot_id
