-- Every ledger row with the first day of its trade month.
SELECT id, trade_date, account_name, flow_type, category_id, category_name, category2_name, amount, currency, rate,
       jpy_amount, content, memo, source, source_hash, segment, CAST(date_trunc('month', trade_date) AS DATE) AS month_start
FROM ledger
