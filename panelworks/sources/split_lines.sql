SELECT *, regexp_replace(line, {{white_space}}) = '' AS is_blank,
       [trim(regexp_replace(field, {{white_space}}), '"') FOR field IN string_split(line, ',')] AS fields
FROM feed_lines
