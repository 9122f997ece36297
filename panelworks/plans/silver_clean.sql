WITH cells AS ({{newest_document_cells}})
SELECT dataset_name, measure, country, year, value,
       country IN (SELECT country FROM aggregate_names) AS is_aggregate_region
FROM ({{typed_cells}}) WHERE year IS NOT NULL AND value IS NOT NULL
