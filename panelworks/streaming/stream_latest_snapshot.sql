SELECT object_key[16:-22] AS dataset_name, first(object_key ORDER BY last_modified DESC, object_key) AS object_key,
       max(last_modified) AS last_modified, count(*) AS snapshot_count, sum(size_bytes)::BIGINT AS total_bytes
FROM bronze_objects WHERE regexp_full_match(object_key, '(?s)bronze/malaria/.+_\d{8}_\d{6}\.json') GROUP BY 1
