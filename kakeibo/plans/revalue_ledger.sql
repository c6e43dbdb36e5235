-- Every ledger row revalued from the month's table rate where one exists.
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
    FROM ledger l
)
SELECT id, trade_date, account_name, flow_type, category_id, category_name, category2_name, amount, currency,
       coalesce(table_rate, rate) AS rate,
       CASE WHEN table_rate IS NOT NULL THEN CAST(round(amount * table_rate, 4) AS DECIMAL(20,4)) ELSE jpy_amount END
           AS jpy_amount,
       content, memo, source, source_hash, segment
FROM priced
