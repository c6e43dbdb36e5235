WITH counted AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS m FROM ledger
    WHERE trade_date IS NOT NULL AND coalesce(memo, '') NOT LIKE '%削除済み%'
), balances AS (
    SELECT account_name, m, sum(coalesce(jpy_amount, 0)) AS balance FROM counted
    WHERE flow_type = 'CF_IN' AND category2_name = '月末残高' GROUP BY account_name, m
), pairs AS (
    SELECT b.account_name, b.m, b.balance, max(p.m) AS prev_m, arg_max(p.balance, p.m) AS prev_balance
    FROM balances b LEFT JOIN balances p ON p.account_name IS NOT DISTINCT FROM b.account_name AND p.m < b.m
    GROUP BY b.account_name, b.m, b.balance
), flows AS (
    SELECT p.account_name, p.m, sum(CASE c.flow_type WHEN 'IN' THEN c.jpy_amount WHEN 'OUT' THEN -c.jpy_amount END) AS flow
    FROM pairs p JOIN counted c ON c.account_name IS NOT DISTINCT FROM p.account_name AND c.m > p.prev_m AND c.m <= p.m
    GROUP BY p.account_name, p.m
)
SELECT p.account_name, strftime(p.m, '%Y-%m'), p.balance, strftime(p.prev_m, '%Y-%m'), p.prev_balance,
       CASE WHEN p.prev_m IS NOT NULL THEN coalesce(f.flow, 0) END,
       CASE WHEN p.prev_m IS NOT NULL THEN p.balance - p.prev_balance - coalesce(f.flow, 0) END
FROM pairs p LEFT JOIN flows f ON f.account_name IS NOT DISTINCT FROM p.account_name AND f.m = p.m
