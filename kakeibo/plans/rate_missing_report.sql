-- Per trade month and currency, the rows with no table rate.
WITH usd AS (SELECT month_start, rate_month_avg AS u FROM fx_rates WHERE currency = 'USD'),
priced AS (
    SELECT l.*,
        CASE WHEN l.currency = 'JPY' THEN CAST(1 AS DECIMAL(20,8))
             WHEN l.currency IN ('USD', 'USDT', 'USDC') THEN
                 (SELECT u FROM usd WHERE usd.month_start = date_trunc('month', l.trade_date))
             WHEN l.currency IN ('BTC', 'ETH') THEN
                 (SELECT CAST(c.usd_month_avg * usd.u AS DECIMAL(20,8)) FROM crypto_rates c JOIN usd
                    ON usd.month_start = c.month_start
                  WHERE c.symbol = l.currency AND c.month_start = date_trunc('month', l.trade_date))
             ELSE (SELECT rate_month_avg FROM fx_rates f
                   WHERE f.currency = l.currency AND f.month_start = date_trunc('month', l.trade_date))
        END AS table_rate
    FROM ledger l WHERE l.trade_date IS NOT NULL
)
SELECT strftime(trade_date, '%Y-%m') AS month, currency, count(*) AS rows_missing,
       CAST(coalesce(sum(jpy_amount), 0) AS DECIMAL(30,4)) AS jpy_stored, count(*) FILTER (WHERE rate IS NULL) AS null_rate
FROM priced WHERE table_rate IS NULL
GROUP BY 1, 2
