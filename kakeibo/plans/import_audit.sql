-- Staged rows, rows with a usable date shape, rows whose fingerprint is already in the ledger.
WITH hashed AS (
    SELECT trade_date, md5(concat_ws(':',
           coalesce(source_file, ''), coalesce(CAST(row_num AS VARCHAR), ''), coalesce(trade_date, ''),
           coalesce(account_name, ''), coalesce(flow_type, ''), coalesce(category_name, ''),
           coalesce(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(currency, ''),
           coalesce(regexp_replace(regexp_replace(CAST(rate AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(regexp_replace(regexp_replace(CAST(jpy_amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(content, ''), coalesce(memo, ''), coalesce(segment, ''))) AS source_hash
    FROM staging
)
SELECT count(*) AS staged,
       count(*) FILTER (WHERE trim(coalesce(trade_date, '')) <> ''
                          AND regexp_matches(replace(trade_date, '/', '-'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')) AS date_ok,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ledger l WHERE l.source_hash = hashed.source_hash))
           AS already_imported
FROM hashed
