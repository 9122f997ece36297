WITH series AS (SELECT '' AS as_of, * FROM ({{long_series}}))
SELECT * EXCLUDE (as_of) FROM ({{panel_features}})
