SELECT fetch_id, f.object_key, last_modified IS NOT NULL AS on_time, last_modified AS landed_at
FROM ({{expected_objects}}) f
LEFT JOIN bronze_objects o
    ON o.object_key = f.object_key AND epoch_us(last_modified) - epoch_us(fetched_at) BETWEEN 0 AND 3600e6
WHERE http_status < 400
