SELECT dataset_name, snapshot_id, record_no, fields FROM ({{envelope_records}}) WHERE dataset_name IS NOT NULL
