SELECT measure, country, year, value, coalesce(who_region, 'OTHER') AS who_region
FROM ({{long_series}}) LEFT JOIN places USING (country)
