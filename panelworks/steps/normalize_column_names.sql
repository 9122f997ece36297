SELECT fetch_id, header, [{{normalized_name}} FOR name IN header] AS normalized FROM ({{usable_responses}})
