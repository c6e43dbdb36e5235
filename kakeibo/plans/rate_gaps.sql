-- Cells of the 2025 backfill grid with no monthly rate.
WITH grid AS (
    SELECT c AS currency, CAST(m AS DATE) AS month_start
    FROM (SELECT unnest(['USD', 'EUR', 'GBP', 'IDR', 'EGP', 'AED', 'TWD']) AS c),
         (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS m)
)
SELECT * FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency = g.currency AND f.month_start = g.month_start)
