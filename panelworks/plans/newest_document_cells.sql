WITH records AS (
    SELECT * FROM ({{envelope_records}}) JOIN feeds USING (dataset_name)
    WHERE file_name IN (SELECT file_name FROM ({{silver_preflight}}))
)
SELECT * FROM ({{named_cells}})
