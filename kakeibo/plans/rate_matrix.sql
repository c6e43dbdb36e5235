-- Twelve months of 2025 with each chosen currency's rate_month_avg (codes compared upper-cased).
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
)
SELECT strftime(m, '%Y-%m') AS month,
    (SELECT rate_month_avg FROM fx_rates WHERE upper(currency) = 'USD' AND month_start = m
      ORDER BY currency = 'USD' DESC, currency DESC LIMIT 1) AS USD,
    (SELECT rate_month_avg FROM fx_rates WHERE upper(currency) = 'EUR' AND month_start = m
      ORDER BY currency = 'EUR' DESC, currency DESC LIMIT 1) AS EUR,
    (SELECT rate_month_avg FROM fx_rates WHERE upper(currency) = 'GBP' AND month_start = m
      ORDER BY currency = 'GBP' DESC, currency DESC LIMIT 1) AS GBP,
    (SELECT rate_month_avg FROM fx_rates WHERE upper(currency) = 'TWD' AND month_start = m
      ORDER BY currency = 'TWD' DESC, currency DESC LIMIT 1) AS TWD,
    (SELECT rate_month_avg FROM fx_rates WHERE upper(currency) = 'IDR' AND month_start = m
      ORDER BY currency = 'IDR' DESC, currency DESC LIMIT 1) AS IDR
FROM months ORDER BY month
