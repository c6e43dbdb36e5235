-- Signed amount and signed yen per trade month and currency, every row.
SELECT strftime(trade_date, '%Y-%m') AS month, currency,
       CAST(coalesce(sum(CASE flow_type WHEN 'IN' THEN amount WHEN 'OUT' THEN -amount ELSE 0 END), 0) AS DECIMAL(30,8))
           AS net_amount,
       CAST(coalesce(sum(CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END), 0)
            AS DECIMAL(30,4)) AS net_jpy,
       count(*) AS rows
FROM ledger WHERE trade_date IS NOT NULL
GROUP BY month, currency
