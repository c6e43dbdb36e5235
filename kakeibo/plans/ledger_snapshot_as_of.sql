-- Ledger rows loaded at or before 2026-01-01 00:00 UTC.
SELECT id, trade_date, account_name, flow_type, category_id, category_name, category2_name, amount, currency, rate,
       jpy_amount, content, memo, source, source_hash, segment
FROM ledger WHERE created <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
