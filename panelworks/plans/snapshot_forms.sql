-- Every snapshot, empty ones too, with the first of the forms in which it is held.
SELECT dataset_name, snapshot_id, ['records', 'json', 'csv'][min(rank)] AS origin
FROM (
    SELECT dataset_name, snapshot_id, 1 AS rank FROM bronze_records
    UNION ALL
    SELECT dataset_name, snapshot_id, 2 FROM ({{parsed_envelopes}}) JOIN feeds USING (dataset_name) WHERE readable
    UNION ALL
    SELECT dataset_name, snapshot_id, 3 FROM ({{usable_responses}})
)
GROUP BY dataset_name, snapshot_id
