SELECT file_name, record_no, header, fields FROM ({{envelope_records}})
