-- Staged rows (repeats kept) whose fingerprint is in the ledger, one row per matching ledger id.
WITH hashed AS (
    SELECT source_file, row_num, md5(concat_ws(':',
           coalesce(source_file, ''), coalesce(CAST(row_num AS VARCHAR), ''), coalesce(trade_date, ''),
           coalesce(account_name, ''), coalesce(flow_type, ''), coalesce(category_name, ''),
           coalesce(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(currency, ''),
           coalesce(regexp_replace(regexp_replace(CAST(rate AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(regexp_replace(regexp_replace(CAST(jpy_amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(content, ''), coalesce(memo, ''), coalesce(segment, ''))) AS source_hash
    FROM staging
)
SELECT h.source_file, h.row_num, h.source_hash, l.id
FROM hashed h JOIN ledger l ON l.source_hash = h.source_hash
