SELECT measure, country, year, count(DISTINCT dataset_name) AS feed_count,
       min(value) AS lowest_value, first(dataset_name ORDER BY value, dataset_name) AS lowest_feed,
       max(value) AS highest_value, last(dataset_name ORDER BY value, dataset_name) AS highest_feed
FROM ({{newest_valid_records}}) JOIN feeds USING (dataset_name)
WHERE measure IN ('deaths', 'death_rate_per_100k', 'incidence_per_1000')
GROUP BY ALL HAVING feed_count > 1
