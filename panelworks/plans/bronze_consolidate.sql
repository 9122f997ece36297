WITH documents AS (
    SELECT file_name, measure_column, json_extract_string(doc, '$.fetched_at') AS declared, coalesce(
        CASE WHEN regexp_matches(declared, '^\d{4}-\d\d-\d\d') THEN try_cast(declared AS TIMESTAMPTZ) END,
        last_modified) AS fetched_at
    FROM ({{parsed_envelopes}}) JOIN feeds USING (dataset_name)
),
last_fetches AS (
    SELECT fetch_id FROM ({{usable_responses}})
    QUALIFY row_number() OVER (PARTITION BY dataset_name, snapshot_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
records AS (
    SELECT dataset_name, snapshot_id, record_no, fetched_at, measure_column, header, fields, 'json' AS origin
    FROM ({{envelope_records}}) JOIN documents USING (file_name)
    UNION ALL
    SELECT dataset_name, snapshot_id, row_number() OVER (PARTITION BY fetch_id ORDER BY line_no), fetched_at,
           measure_column, header, fields, 'csv'
    FROM ({{response_records}}) JOIN last_fetches USING (fetch_id)
),
backwards AS (
    SELECT *, list_reverse(fields) AS texts, list_reverse([{{normalized_name}} FOR name IN header]) AS names
    FROM records
),
offered AS (
    SELECT dataset_name, snapshot_id, record_no, fetched_at, entity, code, raw_year, raw_value, 'records' AS origin
    FROM bronze_records
    UNION ALL
    SELECT dataset_name, snapshot_id, record_no, fetched_at, texts[list_position(names, 'entity')],
           texts[list_position(names, 'code')], texts[list_position(names, 'year')],
           texts[list_position(names, lower(measure_column))], origin
    FROM backwards
)
SELECT offered.* FROM offered JOIN ({{snapshot_forms}}) USING (dataset_name, snapshot_id, origin)
