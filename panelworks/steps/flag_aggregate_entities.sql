SELECT dataset_name, snapshot_id, record_no, country, is_aggregate_region FROM ({{history_reclean}})
