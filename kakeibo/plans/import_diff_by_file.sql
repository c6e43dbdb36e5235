-- Per staged file: de-duplicated rows new to the ledger, already in it, and date rejects.
WITH hashed AS (
    SELECT *, md5(concat_ws(':',
           coalesce(source_file, ''), coalesce(CAST(row_num AS VARCHAR), ''), coalesce(trade_date, ''),
           coalesce(account_name, ''), coalesce(flow_type, ''), coalesce(category_name, ''),
           coalesce(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(currency, ''),
           coalesce(regexp_replace(regexp_replace(CAST(rate AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(regexp_replace(regexp_replace(CAST(jpy_amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(content, ''), coalesce(memo, ''), coalesce(segment, ''))) AS source_hash,
           coalesce(regexp_matches(replace(trade_date, '/', '-'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'), false) AS shaped
    FROM staging
),
dedup AS (
    SELECT DISTINCT source_hash, source_file FROM hashed WHERE shaped
),
files AS (SELECT DISTINCT source_file FROM staging)
SELECT f.source_file,
       (SELECT count(*) FROM dedup d WHERE d.source_file IS NOT DISTINCT FROM f.source_file
          AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.source_hash = d.source_hash)) AS new_rows,
       (SELECT count(*) FROM dedup d WHERE d.source_file IS NOT DISTINCT FROM f.source_file
          AND EXISTS (SELECT 1 FROM ledger l WHERE l.source_hash = d.source_hash)) AS matched_rows,
       (SELECT count(*) FROM hashed h WHERE h.source_file IS NOT DISTINCT FROM f.source_file
          AND (NOT h.shaped OR try_strptime(replace(h.trade_date, '/', '-'), '%Y-%m-%d') IS NULL)) AS rejected_rows
FROM files f
