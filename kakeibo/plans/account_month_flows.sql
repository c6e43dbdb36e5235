-- Net yen flow and rows per account and trade month, total view, transfers dropped.
SELECT account_name, strftime(trade_date, '%Y-%m') AS month,
       CAST(coalesce(sum(CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END), 0)
            AS DECIMAL(30,4)) AS total_jpy,
       count(*) AS cnt
FROM ledger
WHERE trade_date IS NOT NULL
  AND segment IN ('corporate', 'personal', 'corporate_invest', 'personal_invest')
  AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
GROUP BY account_name, month
