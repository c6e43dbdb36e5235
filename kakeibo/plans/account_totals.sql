-- Per account in 2025-07, total view, transfers dropped, memos kept.
WITH month_rows AS (
    SELECT * FROM ledger
    WHERE trade_date >= DATE '2025-07-01' AND trade_date < DATE '2025-08-01'
      AND segment IN ('corporate', 'personal', 'corporate_invest', 'personal_invest')
      AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
),
segment_counts AS (
    SELECT account_name, segment, count(*) AS n,
           CASE segment WHEN 'corporate' THEN 1 WHEN 'personal' THEN 2 WHEN 'corporate_invest' THEN 3 ELSE 4 END AS ord
    FROM month_rows GROUP BY account_name, segment
),
dominant AS (
    SELECT account_name, segment FROM (
        SELECT *, row_number() OVER (PARTITION BY account_name ORDER BY n DESC, ord) AS rn FROM segment_counts
    ) WHERE rn = 1
)
SELECT r.account_name, d.segment,
       CAST(coalesce(sum(CASE r.flow_type WHEN 'IN' THEN r.jpy_amount WHEN 'OUT' THEN -r.jpy_amount ELSE 0 END), 0)
            AS DECIMAL(30,4)) AS total_jpy,
       count(*) AS cnt, max(r.trade_date) AS last_date
FROM month_rows r JOIN dominant d ON r.account_name IS NOT DISTINCT FROM d.account_name
GROUP BY r.account_name, d.segment
ORDER BY total_jpy DESC, r.account_name
