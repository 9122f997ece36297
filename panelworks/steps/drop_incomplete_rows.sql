SELECT dataset_name, snapshot_id, record_no, country, year, value FROM ({{valid_records}})
