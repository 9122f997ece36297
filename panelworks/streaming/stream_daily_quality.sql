SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, coalesce(measure, 'unregistered') AS measure,
       count(*) AS records, count(*) FILTER (year IS NULL OR value IS NULL) AS dropped,
       count(*) FILTER (country = '') AS nameless, max(fetched_at) AS last_fetched_at
FROM ({{typed_records}}) LEFT JOIN feeds USING (dataset_name) GROUP BY ALL
