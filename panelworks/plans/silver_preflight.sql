WITH chosen AS (
    SELECT *, file_name < max(file_name) OVER (PARTITION BY dataset_name) AS superseded,
           [{{normalized_name}} FOR name IN header] AS names
    FROM ({{parsed_envelopes}})
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY last_modified DESC, file_name) = 1
),
checked AS (
    SELECT *, CASE WHEN readable THEN [
        name FOR name IN ['entity', 'year', lower(measure_column)] IF NOT list_contains(names, name)
    ] END AS missing_columns
    FROM feeds LEFT JOIN chosen USING (dataset_name)
)
SELECT dataset_name, file_name,
       CASE
           WHEN file_name IS NULL THEN 'no_file'
           WHEN NOT readable THEN 'unreadable'
           WHEN len(missing_columns) > 0 THEN 'missing_columns'
           WHEN len(records) = 0 THEN 'no_rows'
           ELSE 'ready'
       END AS status,
       missing_columns, coalesce(superseded, false) AS superseded
FROM checked
