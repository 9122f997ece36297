SELECT * FROM ({{usable_responses}}) JOIN ({{split_lines}}) USING (fetch_id)
WHERE line_no > header_no AND line_no <= last_no
