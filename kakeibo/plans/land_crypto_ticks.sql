-- One tick per well-formed [epoch_ms, price] element of bitcoin and ethereum charts.
WITH elems AS (
    SELECT response_id, CASE coin WHEN 'bitcoin' THEN 'BTC' WHEN 'ethereum' THEN 'ETH' END AS symbol, e.value AS e
    FROM provider_responses, json_each(body, '$.prices') e
    WHERE feed = 'coin_chart' AND status = 200 AND json_valid(body) AND coin IN ('bitcoin', 'ethereum')
)
SELECT response_id, symbol, make_timestamp(TRY_CAST(e->>0 AS BIGINT) * 1000) AS ts, TRY_CAST(e->>1 AS DOUBLE) AS price
FROM elems
WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 2
  AND TRY_CAST(e->>0 AS BIGINT) IS NOT NULL AND TRY_CAST(e->>1 AS DOUBLE) IS NOT NULL
