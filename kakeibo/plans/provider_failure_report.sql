-- Replies per feed and month of range_start, and those that yield no quote or tick.
WITH ok AS (
    SELECT * FROM provider_responses WHERE status = 200 AND json_valid(body)
),
quoted AS (
    SELECT r.response_id FROM ok r, json_each(r.body, '$.rates') d, json_each(d.value) c
    WHERE r.feed = 'timeseries' AND json_type(d.value) = 'OBJECT' AND TRY_CAST(d.key AS DATE) IS NOT NULL
      AND TRY_CAST(c.value AS DOUBLE) IS NOT NULL
    UNION
    SELECT response_id FROM ok
    WHERE feed = 'convert' AND TRY_CAST(json_extract(body, '$.result') AS DOUBLE) IS NOT NULL AND range_start IS NOT NULL
    UNION
    SELECT r.response_id FROM ok r, json_each(r.body, '$.rates') c
    WHERE r.feed IN ('historical', 'snapshot_eur') AND TRY_CAST(c.value AS DOUBLE) IS NOT NULL
      AND r.range_start IS NOT NULL
    UNION
    SELECT r.response_id FROM ok r, json_each(r.body, '$.prices') e
    WHERE r.feed = 'coin_chart' AND r.coin IN ('bitcoin', 'ethereum') AND json_type(e.value) = 'ARRAY'
      AND json_array_length(e.value) = 2 AND TRY_CAST(e.value->>0 AS BIGINT) IS NOT NULL
      AND TRY_CAST(e.value->>1 AS DOUBLE) IS NOT NULL
)
SELECT feed, CAST(date_trunc('month', range_start) AS DATE) AS month_start, count(*) AS responses,
       count(*) FILTER (WHERE response_id NOT IN (SELECT response_id FROM quoted)) AS failed
FROM provider_responses GROUP BY 1, 2
