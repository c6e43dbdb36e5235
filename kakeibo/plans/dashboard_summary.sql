-- Net yen flow of 2025-07 and 2025-06 per view, one correlated sum per cell.
WITH counted AS (
    SELECT trade_date, segment,
           CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END AS signed_jpy
    FROM ledger
    WHERE segment IN ('corporate', 'personal', 'corporate_invest', 'personal_invest')
      AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
      AND memo IS NOT NULL AND NOT contains(memo, '削除済み')
),
cells AS (
    SELECT
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted
          WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01') AS now_total,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted
          WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01'
            AND segment IN ('corporate', 'corporate_invest')) AS now_corporate,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted
          WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01'
            AND segment IN ('personal', 'personal_invest')) AS now_personal,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted
          WHERE trade_date >= DATE '2025-06-01' AND trade_date < DATE '2025-07-01') AS prev_total,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted
          WHERE trade_date >= DATE '2025-06-01' AND trade_date < DATE '2025-07-01'
            AND segment IN ('corporate', 'corporate_invest')) AS prev_corporate,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted
          WHERE trade_date >= DATE '2025-06-01' AND trade_date < DATE '2025-07-01'
            AND segment IN ('personal', 'personal_invest')) AS prev_personal
)
SELECT 'total' AS view, CAST(now_total AS DECIMAL(30,4)) AS now_jpy, CAST(prev_total AS DECIMAL(30,4)) AS prev_jpy FROM cells
UNION ALL
SELECT 'corporate', CAST(now_corporate AS DECIMAL(30,4)), CAST(prev_corporate AS DECIMAL(30,4)) FROM cells
UNION ALL
SELECT 'personal', CAST(now_personal AS DECIMAL(30,4)), CAST(prev_personal AS DECIMAL(30,4)) FROM cells
UNION ALL
SELECT 'unassigned', CAST(now_total - now_corporate - now_personal AS DECIMAL(30,4)),
       CAST(prev_total - prev_corporate - prev_personal AS DECIMAL(30,4)) FROM cells
