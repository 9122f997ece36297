SELECT dataset_name, snapshot_id, line_no, header, fields FROM ({{response_records}})
