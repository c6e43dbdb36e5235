SELECT m.id AS manual_id, first(c.id ORDER BY abs(c.trade_date - m.trade_date), c.id) AS csv_id,
       first(c.trade_date - m.trade_date ORDER BY abs(c.trade_date - m.trade_date), c.id) AS days, count(*) AS candidates
FROM ledger m
JOIN ledger c ON c.source = 'csv' AND c.account_name = m.account_name AND c.flow_type = m.flow_type
    AND c.currency = m.currency AND c.amount = m.amount AND c.trade_date BETWEEN m.trade_date - 3 AND m.trade_date + 3
WHERE m.source = 'manual'
GROUP BY m.id
