WITH names AS (
    SELECT file_name, measure, measure_column, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS name
    FROM ({{parsed_envelopes}}) JOIN feeds USING (dataset_name)
),
mapped AS (
    SELECT file_name, column_no, name AS raw_name, {{normalized_name}} AS normalized_name,
           CASE normalized_name WHEN 'entity' THEN 'country' WHEN 'year' THEN 'year'
               WHEN lower(measure_column) THEN measure END AS target_name
    FROM names
)
SELECT *, target_name IS NOT NULL AND column_no = max(column_no) OVER (PARTITION BY file_name, target_name) AS kept
FROM mapped
