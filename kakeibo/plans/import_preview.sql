-- The first three staged rows by file and row number, then load time and category2.
SELECT source_file, row_num, trade_date, account_name, category_name, category2, amount, currency, segment
FROM staging
ORDER BY source_file NULLS FIRST, row_num NULLS FIRST, created NULLS FIRST, category2 NULLS FIRST
LIMIT 3
