WITH numbers AS (
    SELECT * EXCLUDE (country, year, is_aggregate_region, who_region, improving), true AS is_row
    FROM ({{gold_features}})
    -- One row that is not counted, so that an empty table still lists its columns.
    UNION ALL BY NAME SELECT false AS is_row
),
cells AS (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT column_name, count(*) FILTER (is_row AND value IS NULL) AS null_count,
       count(*) FILTER (isinf(value)) AS infinite_count, count(finite) AS finite_count, min(finite) AS min_value,
       max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM cells GROUP BY column_name
