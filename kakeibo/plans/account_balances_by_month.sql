WITH RECURSIVE counted AS (
    SELECT account_name, date_trunc('month', trade_date)::DATE AS m,
           CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END AS flow,
           CASE WHEN flow_type = 'CF_IN' AND category2_name = '月末残高' THEN coalesce(jpy_amount, 0) END AS balance
    FROM ledger WHERE trade_date IS NOT NULL AND coalesce(memo, '') NOT LIKE '%削除済み%'
), monthly AS (
    SELECT account_name, m, coalesce(sum(flow), 0) AS flow, sum(balance) AS balance FROM counted GROUP BY account_name, m
), followed AS (
    SELECT account_name, m, flow, balance IS NOT NULL AS recorded, coalesce(balance, flow)::DECIMAL(30, 4) AS held
    FROM monthly o WHERE m = (SELECT min(m) FROM monthly i WHERE i.account_name IS NOT DISTINCT FROM o.account_name)
    UNION ALL
    SELECT f.account_name, (f.m + INTERVAL 1 MONTH)::DATE, coalesce(n.flow, 0), n.balance IS NOT NULL,
           coalesce(n.balance, f.held + coalesce(n.flow, 0))::DECIMAL(30, 4)
    FROM followed f
    LEFT JOIN monthly n ON n.account_name IS NOT DISTINCT FROM f.account_name AND n.m = (f.m + INTERVAL 1 MONTH)::DATE
    WHERE f.m < (SELECT max(m) FROM monthly)
)
SELECT account_name, strftime(m, '%Y-%m'), flow, recorded, held FROM followed
