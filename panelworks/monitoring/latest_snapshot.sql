SELECT dataset_name, count(object_key) OVER (PARTITION BY dataset_name) AS candidates,
       object_key, last_modified, size_bytes
FROM feeds LEFT JOIN bronze_objects ON starts_with(object_key, bronze_prefix)
QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY last_modified DESC, object_key) = 1
