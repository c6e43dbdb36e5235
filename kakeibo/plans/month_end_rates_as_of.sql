-- Month-end yen rate per currency as of 2025-11-15: a month not yet ended uses the month before.
WITH valid AS (
    SELECT * FROM fx_quotes WHERE base = 'EUR' AND isfinite(value) AND value > 0
),
snap AS (
    SELECT v.quote_date, v.fetched_at, v.currency,
           (SELECT max(value) FROM valid j WHERE j.quote_date = v.quote_date AND j.fetched_at = v.fetched_at
              AND j.currency = 'JPY') / max(v.value) AS rate
    FROM valid v WHERE v.currency <> 'JPY'
    GROUP BY v.quote_date, v.fetched_at, v.currency
),
daily AS (
    SELECT currency, quote_date, arg_max(rate, fetched_at) AS rate FROM snap WHERE rate IS NOT NULL GROUP BY 1, 2
),
months AS (
    SELECT DISTINCT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month_start FROM daily
),
latest AS (
    SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS m, max(quote_date) AS quote_date,
           arg_max(rate, quote_date) AS rate
    FROM daily GROUP BY 1, 2
)
SELECT mo.currency, mo.month_start, l.quote_date, l.rate
FROM months mo JOIN latest l ON l.currency = mo.currency
 AND l.m = CASE WHEN DATE '2025-11-15' < last_day(mo.month_start)
                THEN CAST(mo.month_start - INTERVAL 1 MONTH AS DATE) ELSE mo.month_start END
