-- USDT and USDC take both USD rates of every month that has USD.
WITH pegged AS (
    SELECT s.currency, f.month_start, f.rate_month_avg, f.rate_ttm, 'peg-USD' AS source
    FROM fx_rates f, (VALUES ('USDT'), ('USDC')) AS s(currency)
    WHERE f.currency = 'USD'
)
SELECT currency, month_start, rate_month_avg, rate_ttm, source FROM fx_rates f
WHERE NOT EXISTS (SELECT 1 FROM pegged p WHERE p.currency = f.currency AND p.month_start = f.month_start)
UNION ALL
SELECT * FROM pegged
