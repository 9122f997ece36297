SELECT *,
       max(value) OVER (w RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS value_lag1,
       max(value) OVER (w RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS value_lag2,
       max(value) OVER (w RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING) AS value_lag3,
       avg(value) OVER (w RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_rolling3,
       nullif((value / (value_lag1 + 0) - 1) * 100, 'NaN') AS value_yoy_pct
FROM ({{yearly_figures}}) WINDOW w AS (PARTITION BY measure, country ORDER BY year)
