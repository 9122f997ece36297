WITH headers AS (
    SELECT dataset_name, snapshot_id, arg_min(fields, line_no) AS header
    FROM fetches JOIN ({{split_lines}}) USING (fetch_id) WHERE http_status < 400 AND NOT is_blank GROUP BY ALL
),
named AS (SELECT *, [{{normalized_name}} FOR name IN header] AS names FROM headers),
paired AS (
    SELECT *, lag(snapshot_id) OVER w AS previous_snapshot_id, lag(header) OVER w AS old_header,
           lag(names) OVER w AS old_names
    FROM named WINDOW w AS (PARTITION BY dataset_name ORDER BY snapshot_id)
),
compared AS (
    SELECT *, list_sort(list_distinct([name FOR name IN names IF NOT list_contains(old_names, name)])) AS added,
           list_sort(list_distinct([name FOR name IN old_names IF NOT list_contains(names, name)])) AS removed
    FROM paired WHERE header <> old_header
)
SELECT dataset_name, snapshot_id, previous_snapshot_id,
       CASE WHEN len(added) + len(removed) > 0 THEN 'columns' WHEN names <> old_names THEN 'layout' ELSE 'spelling' END
           AS drift,
       added, removed
FROM compared
