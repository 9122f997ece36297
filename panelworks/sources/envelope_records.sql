SELECT *, [record[name] FOR name IN header] AS fields
FROM (
    SELECT file_name, dataset_name, snapshot_id, header,
           generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM ({{parsed_envelopes}})
)
