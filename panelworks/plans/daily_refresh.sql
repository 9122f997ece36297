WITH newest AS (SELECT dataset_name, max(snapshot_id) AS snapshot_id FROM ({{usable_responses}}) GROUP BY ALL),
records AS (SELECT * FROM ({{response_records}}) JOIN newest USING (dataset_name, snapshot_id)),
cells AS ({{named_cells}}),
series AS (SELECT '' AS as_of, * FROM ({{typed_cells}}) WHERE year IS NOT NULL AND value IS NOT NULL)
SELECT * EXCLUDE (as_of) FROM ({{panel_features}})
