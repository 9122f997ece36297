WITH figures AS (SELECT *, year > max(year) OVER (PARTITION BY measure) - 3 AS is_recent FROM ({{yearly_figures}})),
sorted AS (SELECT measure, list_sort(list(value)) AS earlier FROM figures WHERE NOT is_recent GROUP BY measure),
deciles AS (SELECT measure, [earlier[(k * len(earlier) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted),
binned AS (
    SELECT measure, is_recent, 1 + len([edge FOR edge IN edges IF edge < value]) AS bin
    FROM figures JOIN deciles USING (measure)
),
counted AS (
    SELECT measure, bin::INT AS bin, edges[bin] AS upper_edge, count(*) FILTER (NOT is_recent) AS reference_count,
           count(*) FILTER (is_recent) AS recent_count
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM deciles) LEFT JOIN binned USING (measure, bin) GROUP BY ALL
),
shares AS (
    SELECT *, nullif(reference_count, 0) / sum(reference_count) OVER (PARTITION BY measure) AS p,
           nullif(recent_count, 0) / sum(recent_count) OVER (PARTITION BY measure) AS q
    FROM counted
)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS stability_term FROM shares
