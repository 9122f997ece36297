SELECT dataset_name, snapshot_id, record_no, raw_value, value FROM ({{typed_records}})
