SELECT dataset_name, record_no, country, year, value,
       lag(value, 1) OVER w AS value_lag1, lag(value, 2) OVER w AS value_lag2, lag(value, 3) OVER w AS value_lag3,
       avg(value) FILTER (isfinite(value)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_rolling3,
       nullif((value / (value_lag1 + 0) - 1) * 100, 'NaN') AS value_yoy_pct,
       (year - min(year) OVER feed) / nullif(max(year) OVER feed - min(year) OVER feed, 0) AS year_normalized,
       coalesce(value_yoy_pct < 0, false)::BIGINT AS improving, coalesce(who_region, 'OTHER') AS who_region
FROM ({{newest_valid_records}}) LEFT JOIN places USING (country)
WINDOW w AS (PARTITION BY dataset_name, country ORDER BY year, record_no), feed AS (PARTITION BY dataset_name)
