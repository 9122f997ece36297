SELECT * FROM ({{typed_records}}) WHERE year IS NOT NULL AND value IS NOT NULL
