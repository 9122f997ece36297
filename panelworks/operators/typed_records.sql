WITH cells AS (SELECT * FROM bronze_records) SELECT * FROM ({{typed_cells}})
