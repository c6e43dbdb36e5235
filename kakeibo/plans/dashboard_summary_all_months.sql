-- The dashboard's four views for every month between the ledger's first and last trade month.
WITH counted AS (
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS m, segment,
           CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount ELSE 0 END AS signed_jpy
    FROM ledger
    WHERE segment IN ('corporate', 'personal', 'corporate_invest', 'personal_invest')
      AND NOT coalesce(starts_with(category2_name, '資金移動'), false)
      AND memo IS NOT NULL AND NOT contains(memo, '削除済み')
      AND trade_date IS NOT NULL
),
months AS (
    SELECT CAST(unnest(generate_series(min(date_trunc('month', trade_date)), max(date_trunc('month', trade_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS m
    FROM ledger WHERE trade_date IS NOT NULL
),
per_month AS (
    SELECT months.m,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted c WHERE c.m = months.m) AS t,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted c WHERE c.m = months.m
            AND segment IN ('corporate', 'corporate_invest')) AS c,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted c WHERE c.m = months.m
            AND segment IN ('personal', 'personal_invest')) AS p,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted c WHERE c.m = CAST(months.m - INTERVAL 1 MONTH AS DATE)) AS pt,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted c WHERE c.m = CAST(months.m - INTERVAL 1 MONTH AS DATE)
            AND segment IN ('corporate', 'corporate_invest')) AS pc,
        (SELECT coalesce(sum(signed_jpy), 0) FROM counted c WHERE c.m = CAST(months.m - INTERVAL 1 MONTH AS DATE)
            AND segment IN ('personal', 'personal_invest')) AS pp
    FROM months
)
SELECT strftime(m, '%Y-%m') AS month, v.view, CAST(v.now_jpy AS DECIMAL(30,4)) AS now_jpy,
       CAST(v.prev_jpy AS DECIMAL(30,4)) AS prev_jpy
FROM per_month,
LATERAL (VALUES ('total', t, pt), ('corporate', c, pc), ('personal', p, pp),
                ('unassigned', t - c - p, pt - pc - pp)) AS v(view, now_jpy, prev_jpy)
