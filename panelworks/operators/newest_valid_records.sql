SELECT * FROM ({{valid_records}}) r
WHERE snapshot_id = (SELECT max(snapshot_id) FROM bronze_records b WHERE b.dataset_name = r.dataset_name)
