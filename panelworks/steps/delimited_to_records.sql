WITH cells AS (
    SELECT fetch_id, line_no, generate_subscripts(header, 1) AS place, unnest(header) AS column_name,
           unnest(fields) AS field
    FROM ({{response_records}})
)
SELECT fetch_id, line_no, column_name, arg_max(field, place) AS text FROM cells GROUP BY ALL
