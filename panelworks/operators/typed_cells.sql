-- The rows of `cells` with their country, year and value.
WITH stripped AS (
    SELECT *, regexp_replace(raw_year, {{white_space}}) AS year_text,
           regexp_replace(raw_value, {{white_space}}) AS value_text
    FROM cells
),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(year_text, {{number_pattern}}) THEN try_cast(year_text AS DOUBLE) END AS y
    FROM stripped
)
SELECT * EXCLUDE (year_text, value_text, y),
       coalesce(regexp_replace(entity, {{white_space}}), '') AS country,
       CASE WHEN y = floor(y) THEN try_cast(y AS BIGINT) END AS year,
       CASE WHEN regexp_full_match(value_text, {{number_pattern}}) THEN try_cast(value_text AS DOUBLE) END AS value
FROM numbers
