-- Month-end yen rate per currency: the latest daily cross rate of the month (no as-of date).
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
)
SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month_start, max(quote_date) AS quote_date,
       arg_max(rate, quote_date) AS rate
FROM daily GROUP BY 1, 2
