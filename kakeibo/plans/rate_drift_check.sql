-- Stored monthly rates beside the means recomputed from quotes.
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
recomputed AS (
    SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month_start, avg(1 / value) AS r
    FROM daily GROUP BY 1, 2
)
SELECT f.currency, f.month_start, f.rate_month_avg AS stored, r.r AS recomputed,
       (CAST(f.rate_month_avg AS DOUBLE) - r.r) / r.r AS rel_diff
FROM fx_rates f JOIN recomputed r ON r.currency = f.currency AND r.month_start = f.month_start
