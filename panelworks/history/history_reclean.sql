SELECT dataset_name, snapshot_id, record_no, country, year, value,
       country IN (SELECT country FROM aggregate_names) AS is_aggregate_region,
       coalesce(who_region, 'OTHER') AS who_region,
       CASE WHEN year IS NULL AND value IS NULL THEN 'both' WHEN year IS NULL THEN 'year'
           WHEN value IS NULL THEN 'value' END AS reject_reason
FROM ({{typed_records}}) LEFT JOIN places USING (country)
