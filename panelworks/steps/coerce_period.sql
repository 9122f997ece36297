SELECT dataset_name, snapshot_id, record_no, raw_year, year FROM ({{typed_records}})
