-- The rows of 2025-07, every segment and currency, transfers dropped, ordered by date then id.
SELECT id, trade_date AS date, account_name AS account, flow_type AS type, category_id, category_name,
       category2_name, amount, currency, rate, jpy_amount, content, memo, segment
FROM ledger
WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01'
  AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
ORDER BY date, id
