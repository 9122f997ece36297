SELECT dataset_name, snapshot_id, min(fetched_at) AS fetched_at, source_url, count(*) AS record_count,
       ['entity', 'code', 'year', coalesce(measure_column, 'value')] AS "columns"
FROM bronze_records LEFT JOIN feeds USING (dataset_name) GROUP BY ALL
