SELECT snapshot_id, count(*) AS attempted, count(*) FILTER (ok) AS fetched, count(size_bytes) FILTER (ok) AS landed,
       coalesce(list(dataset_name ORDER BY dataset_name) FILTER (NOT ok), []) AS failed_feeds,
       coalesce(list(dataset_name ORDER BY dataset_name) FILTER (ok AND size_bytes IS NULL), []) AS missing_feeds,
       landed = 0 AS aborted, landed > 0 AND landed = fetched AS all_verified
FROM (SELECT *, coalesce(http_status < 400, false) AS ok FROM ({{expected_objects}}))
LEFT JOIN bronze_objects USING (object_key) GROUP BY snapshot_id
