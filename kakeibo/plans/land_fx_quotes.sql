-- One quote per currency and day from 200 replies with JSON bodies; non-numeric values give nothing.
WITH ok AS (
    SELECT * FROM provider_responses WHERE status = 200 AND json_valid(body)
),
series AS (
    SELECT r.response_id, TRY_CAST(d.key AS DATE) AS quote_date, r.base, c.key AS currency,
           TRY_CAST(c.value AS DOUBLE) AS value, r.feed
    FROM ok r, json_each(r.body, '$.rates') d, json_each(d.value) c
    WHERE r.feed = 'timeseries' AND json_type(d.value) = 'OBJECT'
),
convert AS (
    SELECT response_id, range_start AS quote_date, base, trim(symbols) AS currency,
           TRY_CAST(json_extract(body, '$.result') AS DOUBLE) AS value, feed
    FROM ok WHERE feed = 'convert'
),
single_day AS (
    SELECT r.response_id, r.range_start AS quote_date, r.base, c.key AS currency, TRY_CAST(c.value AS DOUBLE) AS value,
           r.feed
    FROM ok r, json_each(r.body, '$.rates') c
    WHERE r.feed IN ('historical', 'snapshot_eur')
)
SELECT * FROM (SELECT * FROM series UNION ALL SELECT * FROM convert UNION ALL SELECT * FROM single_day)
WHERE value IS NOT NULL AND quote_date IS NOT NULL
