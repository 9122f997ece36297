WITH counts AS (SELECT fetch_id, count(*) AS records FROM ({{response_records}}) GROUP BY fetch_id)
SELECT dataset_name, snapshot_id, fetched_at, source_url, coalesce(records, 0) AS record_count, header AS "columns"
FROM ({{usable_responses}}) LEFT JOIN counts USING (fetch_id)
