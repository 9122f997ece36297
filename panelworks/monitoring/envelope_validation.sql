WITH faults AS (
    SELECT file_name, count(*) FILTER (list_count(fields) < len(header)) AS incomplete,
           count(*) FILTER (NOT list_has_all(header, map_keys(record))) AS with_extras
    FROM ({{envelope_records}}) GROUP BY file_name
)
SELECT file_name, readable,
       CASE WHEN json_type(doc, '$.record_count') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(json_extract_string(doc, '$.record_count') AS BIGINT) END AS declared_count,
       len(records) AS actual_count,
       CASE WHEN readable THEN coalesce(dataset_name = json_extract_string(doc, '$.dataset_name'), false) END
           AS name_matches,
       (len(header) - list_unique(header))::INT AS repeated_names,
       CASE WHEN readable THEN coalesce(incomplete, 0) END AS incomplete_records,
       CASE WHEN readable THEN coalesce(with_extras, 0) END AS records_with_extras
FROM ({{parsed_envelopes}}) LEFT JOIN faults USING (file_name)
