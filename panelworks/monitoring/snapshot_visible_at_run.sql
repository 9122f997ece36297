WITH runs AS (SELECT snapshot_id, min(fetched_at) AS run_started_at FROM fetches GROUP BY ALL),
owned AS (SELECT dataset_name, o.* FROM feeds JOIN bronze_objects o ON starts_with(object_key, bronze_prefix)),
asked AS (SELECT dataset_name, runs.* FROM feeds, runs)
SELECT a.*, count(object_key) OVER (PARTITION BY a.dataset_name, snapshot_id) AS visible_objects,
       object_key, last_modified
FROM asked a LEFT JOIN owned o ON o.dataset_name = a.dataset_name AND last_modified <= run_started_at
QUALIFY row_number() OVER (PARTITION BY a.dataset_name, snapshot_id ORDER BY last_modified DESC, object_key) = 1
