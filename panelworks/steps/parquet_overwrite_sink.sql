SELECT * FROM ({{panel_outer_join}})
