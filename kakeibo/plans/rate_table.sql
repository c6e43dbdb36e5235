-- Yen rate per month of 2025 and symbol: fiat from rate_month_avg, BTC/ETH as USD mean × USD rate.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
),
symbols(symbol) AS (VALUES ('USD'), ('EUR'), ('BTC'), ('ETH'))
SELECT strftime(m, '%Y-%m') AS month, symbol,
    CASE WHEN symbol IN ('BTC', 'ETH')
         THEN CAST((SELECT c.usd_month_avg * f.rate_month_avg FROM crypto_rates c JOIN fx_rates f
                    ON f.currency = 'USD' AND f.month_start = c.month_start
                    WHERE c.symbol = s.symbol AND c.month_start = m) AS DOUBLE)
         ELSE CAST((SELECT rate_month_avg FROM fx_rates WHERE currency = s.symbol AND month_start = m) AS DOUBLE)
    END AS rate
FROM months, symbols s ORDER BY month, symbol
