WITH lines AS ({{split_lines}}),
extents AS (
    SELECT fetch_id, min(line_no) FILTER (NOT is_blank) AS header_no, max(line_no) FILTER (NOT is_blank) AS last_no
    FROM lines GROUP BY fetch_id
)
SELECT f.*, source_url, measure_column, measure, header_no, last_no, coalesce(h.fields, ['']) AS header
FROM fetches f JOIN feeds USING (dataset_name) JOIN extents e USING (fetch_id)
LEFT JOIN lines h ON h.fetch_id = f.fetch_id AND h.line_no = e.header_no
WHERE http_status < 400
