WITH failed AS (SELECT * FROM fetches WHERE http_status IS NULL OR http_status >= 400),
succeeded AS (SELECT * FROM fetches WHERE http_status < 400)
SELECT f.dataset_name, min(f.snapshot_id) AS first_snapshot_id, max(f.snapshot_id) AS last_snapshot_id,
       count(*) AS failures, count(*) - count(f.http_status) AS unanswered,
       arg_min(f.fetched_at, f.snapshot_id) AS started_at, s.fetched_at AS recovered_at
FROM failed f ASOF LEFT JOIN succeeded s ON s.dataset_name = f.dataset_name AND f.snapshot_id < s.snapshot_id
GROUP BY f.dataset_name, s.snapshot_id, s.fetched_at
