-- Category 3 for uncategorised OUT rows of 2025-07; every row's id and category_id.
SELECT id,
       CASE WHEN trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01' AND flow_type = 'OUT'
                 AND category_id IS NULL THEN 3 ELSE category_id END AS category_id
FROM ledger
