WITH tried AS (
    SELECT dataset_name, count(fetch_id) AS attempts, count(*) FILTER (http_status < 400) AS successes,
           max(snapshot_id) FILTER (http_status < 400) AS last_snapshot_id,
           arg_max(fetched_at, snapshot_id) FILTER (http_status < 400) AS last_success_at
    FROM feeds LEFT JOIN fetches USING (dataset_name) GROUP BY dataset_name
)
SELECT *, (epoch_us((SELECT max(fetched_at) FROM fetches)) - epoch_us(last_success_at)) / 3600e6 AS age_hours,
       (SELECT count(DISTINCT snapshot_id) FROM fetches WHERE snapshot_id > coalesce(last_snapshot_id, ''))
           AS runs_behind
FROM tried
