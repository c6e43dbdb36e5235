-- fx_rates with each currency-month's monthly mean written to both columns (source monthly_mean).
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
),
updates AS (
    SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month_start,
           CAST(round(avg(1 / value), 8) AS DECIMAL(20,8)) AS r
    FROM daily GROUP BY 1, 2
)
SELECT currency, month_start, rate_month_avg, rate_ttm, source FROM fx_rates f
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.currency = f.currency AND u.month_start = f.month_start)
UNION ALL
SELECT currency, month_start, r, r, 'monthly_mean' FROM updates
