SELECT dataset_name, record_no, snapshot_id, measure, country, year, value,
       country IN (SELECT country FROM aggregate_names) AS is_aggregate_region
FROM ({{newest_valid_records}}) JOIN feeds USING (dataset_name)
