SELECT dataset_name, snapshot_id, country, year, previous_snapshot_id,
       CASE WHEN old_value IS NULL THEN 'added' WHEN value IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
       old_value, value AS new_value
FROM ({{point_timelines}}) WHERE previous_snapshot_id IS NOT NULL AND value IS DISTINCT FROM old_value
