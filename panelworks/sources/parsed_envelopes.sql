WITH documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM envelopes),
checked AS (
    SELECT *, coalesce(
        json_type(doc, '$.columns') = 'ARRAY' AND json_type(doc, '$.data') = 'ARRAY'
        AND len([kind FOR kind IN json_type(doc, '$.columns[*]') IF kind <> 'VARCHAR']) = 0
        AND len([kind FOR kind IN json_type(doc, '$.data[*]') IF kind <> 'OBJECT']) = 0, false) AS readable
    FROM documents
)
SELECT file_name, last_modified, readable, CASE WHEN readable THEN doc END AS doc,
       CASE WHEN regexp_full_match(file_name, '(?s).+_\d{8}_\d{6}\.json') THEN file_name[:-22] END AS dataset_name,
       CASE WHEN dataset_name IS NOT NULL THEN file_name[-20:-6] END AS snapshot_id,
       CASE WHEN readable THEN json_extract_string(doc, '$.columns[*]') END AS header,
       CASE WHEN readable THEN from_json(json_extract(doc, '$.data'), '["MAP(VARCHAR, VARCHAR)"]') END AS records
FROM checked
