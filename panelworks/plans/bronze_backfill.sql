SELECT file_name, dataset_name, snapshot_id,
       CASE WHEN dataset_name IS NULL THEN 'bad_name' WHEN NOT readable THEN 'unreadable' ELSE 'landed' END AS status,
       CASE WHEN status = 'landed' THEN len(records) END AS record_count
FROM ({{parsed_envelopes}})
