-- Yen per unit per currency and month: mean over days of 1/quote, latest valid fetch per day.
WITH valid AS (
    SELECT * FROM fx_quotes
    WHERE feed = 'timeseries' AND base = 'JPY' AND currency <> 'JPY' AND isfinite(value) AND value > 0
),
daily AS (
    SELECT currency, quote_date, value FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, base, currency, quote_date
                                     ORDER BY fetched_at DESC NULLS LAST, value DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)
SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month_start, avg(1 / value) AS rate, count(*) AS days
FROM daily GROUP BY 1, 2
