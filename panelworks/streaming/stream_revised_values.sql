SELECT dataset_name, country, year, count(DISTINCT value) AS distinct_values,
       first(value ORDER BY snapshot_id, record_no) AS first_published,
       last(value ORDER BY snapshot_id, record_no) AS latest_published, max(snapshot_id) AS latest_snapshot_id
FROM ({{valid_records}}) GROUP BY ALL HAVING distinct_values > 1
