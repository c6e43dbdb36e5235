WITH trades AS (
    SELECT currency, date_trunc('month', trade_date)::DATE AS m,
           CASE flow_type WHEN 'IN' THEN 1 WHEN 'OUT' THEN -1 ELSE 0 END AS sign, amount, jpy_amount
    FROM ledger WHERE trade_date IS NOT NULL
), months AS (
    SELECT t.currency, unnest(generate_series(min(m), (SELECT max(m) FROM trades), INTERVAL 1 MONTH))::DATE AS m
    FROM trades t GROUP BY t.currency
), held AS (
    SELECT g.currency, g.m, coalesce(sum(t.sign * t.amount), 0)::DECIMAL(30, 8) AS quantity,
           coalesce(sum(t.sign * t.jpy_amount), 0)::DECIMAL(30, 4) AS cost_jpy
    FROM months g JOIN trades t ON t.currency IS NOT DISTINCT FROM g.currency AND t.m <= g.m
    GROUP BY g.currency, g.m
), rated AS (
    SELECT h.*, CASE
        WHEN h.currency = 'JPY' THEN 100000000::HUGEINT
        WHEN h.currency IN ('USD', 'USDT', 'USDC') THEN (u.rate_month_avg * 100000000)::HUGEINT
        WHEN h.currency IN ('BTC', 'ETH') THEN
            ((c.usd_month_avg * 100000000)::HUGEINT * (u.rate_month_avg * 100000000)::HUGEINT + 50000000) // 100000000
        ELSE (o.rate_month_avg * 100000000)::HUGEINT END AS rate8
    FROM held h
    LEFT JOIN fx_rates u ON u.currency = 'USD' AND u.month_start = h.m
    LEFT JOIN fx_rates o ON o.currency = h.currency AND o.month_start = h.m
    LEFT JOIN crypto_rates c ON c.symbol = h.currency AND c.month_start = h.m
), valued AS (
    SELECT *, sign(quantity)::HUGEINT * ((abs(quantity * 100000000)::HUGEINT * rate8 + 500000000000) // 1000000000000) AS value4
    FROM rated
)
SELECT currency, strftime(m, '%Y-%m') AS month, quantity, cost_jpy, rate8::DECIMAL(20, 0) * 0.00000001 AS rate,
       value4::DECIMAL(33, 0) * 0.0001 AS value_jpy, (value4 - (cost_jpy * 10000)::HUGEINT)::DECIMAL(33, 0) * 0.0001 AS gain_jpy
FROM valued
