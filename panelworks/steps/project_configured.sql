SELECT dataset_name, record_no, entity, raw_year, raw_value FROM ({{newest_document_cells}})
