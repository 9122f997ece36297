SELECT object_key,
       CASE WHEN fetch_id IS NULL THEN 'unexpected' WHEN size_bytes IS NULL THEN 'missing'
           ELSE 'verified' END AS status,
       fetch_id, last_modified, size_bytes
FROM (SELECT * FROM ({{expected_objects}}) WHERE http_status < 400)
FULL JOIN (SELECT * FROM bronze_objects WHERE starts_with(object_key, 'bronze/malaria/')) USING (object_key)
