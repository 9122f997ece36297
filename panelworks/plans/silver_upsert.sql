WITH stored AS (
    SELECT measure, country, year, max(value) AS previous_value FROM ({{long_series}}) WHERE NOT isnan(value)
    GROUP BY ALL
),
incoming AS (
    SELECT measure, country, year, value AS new_value FROM ({{newest_valid_records}}) JOIN feeds USING (dataset_name)
    WHERE measure IN ('deaths', 'death_rate_per_100k', 'incidence_per_1000')
    QUALIFY row_number() OVER (
        PARTITION BY measure, country, year ORDER BY snapshot_id DESC, dataset_name DESC, record_no DESC
    ) = 1
)
SELECT measure, country, year, coalesce(new_value, previous_value) AS value, previous_value,
       CASE
           WHEN previous_value IS NULL THEN 'inserted'
           WHEN new_value IS NULL THEN 'kept'
           WHEN new_value = previous_value THEN 'unchanged'
           ELSE 'updated'
       END AS action
FROM stored FULL JOIN incoming USING (measure, country, year)
