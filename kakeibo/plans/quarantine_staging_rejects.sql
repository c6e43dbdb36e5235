-- Staged rows whose date is badly shaped or names no calendar day.
SELECT source_file, row_num, trade_date,
       CASE WHEN NOT coalesce(regexp_matches(replace(trade_date, '/', '-'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'), false)
            THEN 'bad_format' ELSE 'impossible_date' END AS reason
FROM staging
WHERE NOT coalesce(regexp_matches(replace(trade_date, '/', '-'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'), false)
   OR try_strptime(replace(trade_date, '/', '-'), '%Y-%m-%d') IS NULL
