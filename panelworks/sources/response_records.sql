SELECT * FROM ({{body_lines}}) WHERE len(fields) = len(header)
