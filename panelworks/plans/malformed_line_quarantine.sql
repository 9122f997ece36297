SELECT fetch_id, line_no, dataset_name, line, len(header)::INT AS expected_fields, len(fields)::INT AS found_fields,
       CASE
           WHEN is_blank THEN 'blank'
           -- Of the stretches between quotes, every other one lies outside them.
           WHEN len(string_split(array_to_string(string_split(line, '"')[1:-1:2], ''), ',')) = len(header)
               THEN 'quoted_comma'
           WHEN len(fields) < len(header) THEN 'too_few'
           ELSE 'too_many'
       END AS reason
FROM ({{body_lines}}) WHERE len(fields) <> len(header)
