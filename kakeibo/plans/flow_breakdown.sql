-- In, out, unsigned cash flow (month-end balances excluded) and gross total for 2025-07.
SELECT
    CAST(coalesce(sum(jpy_amount) FILTER (WHERE flow_type = 'IN' OR (flow_type = 'CF_IN' AND category2_name = '月末残高')), 0)
         AS DECIMAL(30,4)) AS in_jpy,
    CAST(coalesce(sum(jpy_amount) FILTER (WHERE flow_type = 'OUT'), 0) AS DECIMAL(30,4)) AS out_jpy,
    CAST(coalesce(sum(jpy_amount) FILTER (WHERE flow_type IN ('CF_IN', 'CF_OUT')
                                          AND category2_name IS DISTINCT FROM '月末残高'), 0) AS DECIMAL(30,4)) AS cf_jpy,
    CAST(coalesce(sum(jpy_amount), 0) AS DECIMAL(30,4)) AS total_jpy
FROM ledger
WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01'
  AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
