WITH lines AS (
    SELECT fetch_id, line_no, dataset_name, measure_column, regexp_replace(line, '\r$', '') AS line
    FROM feed_lines JOIN fetches USING (fetch_id) JOIN feeds USING (dataset_name)
    WHERE http_status < 400 AND regexp_replace(line, {{white_space}}) <> ''
),
parsed AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY line_no) AS turn,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
),
backwards AS (
    SELECT r.*, list_reverse(r.fields) AS cells, list_reverse([{{normalized_name}} FOR name IN h.fields]) AS names
    FROM parsed r JOIN parsed h ON h.fetch_id = r.fetch_id AND h.turn = 1
    WHERE r.turn > 1 AND len(r.fields) = len(h.fields)
)
SELECT fetch_id, line_no, dataset_name,
       nullif(cells[list_position(names, 'entity')], '') AS entity,
       nullif(cells[list_position(names, 'code')], '') AS code,
       nullif(cells[list_position(names, 'year')], '') AS raw_year,
       nullif(cells[list_position(names, lower(measure_column))], '') AS raw_value
FROM backwards
