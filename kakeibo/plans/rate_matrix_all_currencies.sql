WITH stored AS (SELECT upper(currency) AS currency, month_start, rate_month_avg FROM fx_rates WHERE year(month_start) = 2025)
SELECT strftime(g.m, '%Y-%m') AS month, c.currency, max(s.rate_month_avg) AS rate
FROM (SELECT DISTINCT currency FROM stored) c
CROSS JOIN (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS m) g
LEFT JOIN stored s ON s.currency = c.currency AND s.month_start = g.m
GROUP BY g.m, c.currency
