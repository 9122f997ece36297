WITH sizes AS (
    SELECT dataset_name, snapshot_id, count(*) AS record_count, count(DISTINCT entity) AS entity_count
    FROM bronze_records GROUP BY ALL
)
SELECT *, avg(record_count) OVER w AS trailing_mean,
       coalesce(5 * record_count * count(*) OVER w < 4 * sum(record_count) OVER w, false) AS shrunk
FROM sizes WINDOW w AS (PARTITION BY dataset_name ORDER BY snapshot_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
