SELECT * FROM ({{panel_outer_join}}) ORDER BY ALL NULLS FIRST
