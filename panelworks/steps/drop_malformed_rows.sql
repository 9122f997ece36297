SELECT fetch_id, line_no, line FROM ({{response_records}})
