-- Each distinct staged date text with its date, when it is Y-M-D (slashes allowed) and real.
SELECT raw,
       CASE WHEN regexp_matches(replace(raw, '/', '-'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN CAST(try_strptime(replace(raw, '/', '-'), '%Y-%m-%d') AS DATE) END AS trade_date
FROM (SELECT DISTINCT trade_date AS raw FROM staging)
