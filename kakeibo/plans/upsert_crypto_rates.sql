-- crypto_rates with each symbol-month's mean tick price (8 places).
WITH updates AS (
    SELECT symbol, CAST(date_trunc('month', ts) AS DATE) AS month_start,
           CAST(round(avg(price), 8) AS DECIMAL(20,8)) AS usd_month_avg
    FROM crypto_ticks
    WHERE isfinite(price) AND ts <= CAST(last_day(CAST(ts AS DATE)) AS TIMESTAMPTZ)
    GROUP BY 1, 2 HAVING avg(price) <> 0
)
SELECT symbol, month_start, usd_month_avg FROM crypto_rates c
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.symbol = c.symbol AND u.month_start = c.month_start)
UNION ALL
SELECT * FROM updates
