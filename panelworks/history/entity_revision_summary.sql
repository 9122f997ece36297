WITH points AS (
    SELECT country, dataset_name, year, count(*) AS records,
           first(value ORDER BY snapshot_id, record_no) AS earliest,
           last(value ORDER BY snapshot_id, record_no) AS latest
    FROM ({{valid_records}}) WHERE isfinite(value) GROUP BY ALL
),
sized AS (SELECT *, CASE WHEN earliest NOT IN (latest, 0) THEN abs(latest / earliest - 1) * 100 END AS pct FROM points)
SELECT country, sum(records)::BIGINT AS records, count(DISTINCT dataset_name) AS feed_count, count(*) AS points,
       count(*) FILTER (earliest <> latest) AS revised_points, median(pct) AS median_revision_pct,
       max(pct) AS max_revision_pct
FROM sized GROUP BY country
