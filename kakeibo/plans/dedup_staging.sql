-- One staged row per fingerprint among well-shaped dates: latest created, then greatest category2.
WITH hashed AS (
    SELECT *, md5(concat_ws(':',
           coalesce(source_file, ''), coalesce(CAST(row_num AS VARCHAR), ''), coalesce(trade_date, ''),
           coalesce(account_name, ''), coalesce(flow_type, ''), coalesce(category_name, ''),
           coalesce(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(currency, ''),
           coalesce(regexp_replace(regexp_replace(CAST(rate AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(regexp_replace(regexp_replace(CAST(jpy_amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(content, ''), coalesce(memo, ''), coalesce(segment, ''))) AS source_hash
    FROM staging
    WHERE regexp_matches(replace(trade_date, '/', '-'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
)
SELECT source_hash, source_file, row_num, trade_date, category2, created FROM (
    SELECT *, row_number() OVER (PARTITION BY source_hash ORDER BY created DESC, category2 DESC NULLS LAST) AS rn
    FROM hashed
) WHERE rn = 1
