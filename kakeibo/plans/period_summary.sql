-- In, out, net and change for 2025-07, all segments and currencies, transfers dropped.
WITH rows AS (
    SELECT * FROM ledger WHERE NOT coalesce(starts_with(category2_name, '資金移動'), false)
),
now_in AS (
    SELECT coalesce(sum(jpy_amount), 0) AS v FROM rows
    WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01'
      AND (flow_type = 'IN' OR (flow_type = 'CF_IN' AND category2_name = '月末残高'))
),
now_out AS (
    SELECT coalesce(sum(jpy_amount), 0) AS v FROM rows
    WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01' AND flow_type = 'OUT'
),
prev AS (
    SELECT coalesce(sum(CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END), 0) AS v
    FROM rows WHERE trade_date >= DATE '2025-06-01' AND trade_date < DATE '2025-07-01'
)
SELECT CAST(now_in.v AS DECIMAL(30,4)) AS in_jpy, CAST(now_out.v AS DECIMAL(30,4)) AS out_jpy,
       CAST(now_in.v - now_out.v AS DECIMAL(30,4)) AS total_jpy, CAST(prev.v AS DECIMAL(30,4)) AS prev_total_jpy,
       CAST(now_in.v - now_out.v - prev.v AS DECIMAL(30,4)) AS mom_diff_jpy
FROM now_in, now_out, prev
