-- The raw cells of `records`, which have a header, fields and their feed's measure_column.
WITH backwards AS (
    SELECT *, list_reverse(fields) AS texts, list_reverse([{{normalized_name}} FOR name IN header]) AS names
    FROM records
)
SELECT *, texts[list_position(names, 'entity')] AS entity, texts[list_position(names, 'year')] AS raw_year,
       texts[list_position(names, lower(measure_column))] AS raw_value
FROM backwards WHERE list_has_all(names, ['entity', 'year', lower(measure_column)])
