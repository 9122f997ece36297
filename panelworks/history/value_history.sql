WITH versioned AS (
    SELECT *, count(*) FILTER (value IS DISTINCT FROM old_value)
        OVER (PARTITION BY dataset_name, country, year ORDER BY snapshot_id) AS version
    FROM ({{point_timelines}}) WHERE value IS NOT NULL
)
SELECT dataset_name, country, year, version::INT AS version, value, min(snapshot_id) AS valid_from,
       arg_max_null(next_snapshot_id, snapshot_id) AS valid_to, count(*) AS snapshots
FROM versioned GROUP BY ALL
