SELECT dataset_name, snapshot_id, record_no, entity, country FROM ({{typed_records}})
