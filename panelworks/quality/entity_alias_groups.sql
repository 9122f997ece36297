WITH RECURSIVE usages AS (
    SELECT DISTINCT regexp_replace(entity, {{white_space}}) AS entity_name,
           nullif(regexp_replace(code, {{white_space}}), '') AS code
    FROM bronze_records WHERE entity_name <> ''
),
reached AS (
    SELECT entity_name, entity_name AS other FROM usages
    UNION
    SELECT r.entity_name, b.entity_name
    FROM reached r JOIN usages a ON a.entity_name = r.other JOIN usages b USING (code)
)
SELECT r.entity_name, min(other) AS group_name, count(DISTINCT other) AS group_size, count(DISTINCT code) AS group_codes
FROM reached r JOIN usages u ON u.entity_name = r.other GROUP BY r.entity_name
