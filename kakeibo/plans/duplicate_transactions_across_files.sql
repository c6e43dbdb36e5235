-- Groups of two or more ledger rows with equal transaction fields (NULL equals NULL).
SELECT min(id) AS first_id, count(*) AS copies, list(id ORDER BY id) AS ids
FROM ledger
GROUP BY trade_date, account_name, flow_type, amount, currency, jpy_amount, content, memo, segment
HAVING count(*) >= 2
