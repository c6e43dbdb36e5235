-- Per currency and month, the first feed (timeseries, convert, historical, sampled) with a valid quote.
WITH valid AS (
    SELECT *, CAST(date_trunc('month', quote_date) AS DATE) AS m,
           CASE feed WHEN 'timeseries' THEN 1 WHEN 'convert' THEN 2 WHEN 'historical' THEN 3 WHEN 'sampled' THEN 4 END AS prio
    FROM fx_quotes
    WHERE base = 'JPY' AND currency <> 'JPY' AND isfinite(value) AND value > 0
      AND feed IN ('timeseries', 'convert', 'historical', 'sampled')
),
daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, base, currency, quote_date
                                     ORDER BY fetched_at DESC NULLS LAST, value DESC) AS rn
        FROM valid
    ) WHERE rn = 1
),
best AS (SELECT currency, m, min(prio) AS prio FROM daily GROUP BY 1, 2)
SELECT d.currency, d.m AS month_start, avg(1 / d.value) AS rate, any_value(d.feed) AS feed
FROM daily d JOIN best b ON d.currency = b.currency AND d.m = b.m AND d.prio = b.prio
GROUP BY d.currency, d.m
