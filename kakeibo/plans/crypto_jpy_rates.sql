-- Yen per coin: USD mean × the same month's USD rate.
SELECT c.symbol, c.month_start, CAST(c.usd_month_avg * f.rate_month_avg AS DOUBLE) AS jpy_rate
FROM crypto_rates c JOIN fx_rates f ON f.currency = 'USD' AND f.month_start = c.month_start
