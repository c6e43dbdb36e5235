-- Monthly means written into the 2025 backfill grid's cells of fx_rates.
WITH grid AS (
    SELECT c AS currency, CAST(m AS DATE) AS month_start
    FROM (SELECT unnest(['USD', 'EUR', 'GBP', 'IDR', 'EGP', 'AED', 'TWD']) AS c),
         (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS m)
),
valid AS (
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
    SELECT d.currency, CAST(date_trunc('month', d.quote_date) AS DATE) AS month_start,
           CAST(round(avg(1 / d.value), 8) AS DECIMAL(20,8)) AS r
    FROM daily d
    WHERE EXISTS (SELECT 1 FROM grid g WHERE g.currency = d.currency
                    AND g.month_start = CAST(date_trunc('month', d.quote_date) AS DATE))
    GROUP BY 1, 2
)
SELECT currency, month_start, rate_month_avg, rate_ttm, source FROM fx_rates f
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.currency = f.currency AND u.month_start = f.month_start)
UNION ALL
SELECT currency, month_start, r, r, 'monthly_mean' FROM updates
