WITH series AS (SELECT '' AS as_of, * FROM ({{silver_clean}}))
SELECT * EXCLUDE (as_of) FROM ({{panel_features}})
