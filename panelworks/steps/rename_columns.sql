SELECT fetch_id, n.header, [
    CASE name WHEN 'entity' THEN 'country' WHEN 'year' THEN 'year' WHEN lower(measure_column) THEN measure ELSE name END
    FOR name IN normalized
] AS renamed
FROM ({{normalize_column_names}}) n JOIN ({{usable_responses}}) USING (fetch_id)
