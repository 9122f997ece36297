SELECT *, 'bronze/malaria/' || dataset_name || '_' || snapshot_id || '.json' AS object_key FROM fetches
