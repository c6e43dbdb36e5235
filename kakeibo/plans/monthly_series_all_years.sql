-- Zero-filled monthly net flow for every ledger year and the views total, corporate, personal.
WITH years AS (
    SELECT unnest(range(CAST(min(year(trade_date)) AS BIGINT), CAST(max(year(trade_date)) AS BIGINT) + 1)) AS y
    FROM ledger WHERE trade_date IS NOT NULL
),
views(view, segs) AS (
    VALUES ('total', ['corporate', 'personal', 'corporate_invest', 'personal_invest']),
           ('corporate', ['corporate', 'corporate_invest']),
           ('personal', ['personal', 'personal_invest'])
),
cells AS (
    SELECT y, view, segs, make_date(CAST(y AS INTEGER), mo, 1) AS m
    FROM years, views, (SELECT unnest(range(1, 13)) AS mo)
)
SELECT CAST(y AS INTEGER) AS year, view, strftime(m, '%Y-%m') AS month,
       CAST((SELECT coalesce(sum(CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END), 0)
             FROM ledger
             WHERE trade_date >= m AND trade_date < CAST(m + INTERVAL 1 MONTH AS DATE)
               AND list_contains(segs, segment)
               AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
               AND memo IS NOT NULL AND NOT contains(memo, '削除済み')) AS DECIMAL(30,4)) AS total_jpy
FROM cells
