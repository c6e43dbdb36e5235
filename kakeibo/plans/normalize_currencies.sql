-- Canonical code of every raw currency text under the universe, csv and manual policies.
WITH raw AS (
    SELECT currency AS raw FROM staging UNION SELECT currency FROM entries
    UNION SELECT currency FROM ledger UNION SELECT code FROM currency_master
),
forms AS (
    SELECT raw,
        nullif(upper(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS u,
        upper(replace(raw, ' ', '')) AS c,
        nullif(regexp_replace(upper(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '[^A-Z]', '', 'g'), '') AS m
    FROM raw
)
SELECT raw,
    CASE WHEN u IN ('JPY', 'YEN', 'JPN') THEN 'JPY' WHEN u IN ('NT$', 'NTD', 'TWD') THEN 'TWD'
         WHEN u IN ('WBTC', 'XBT') THEN 'BTC' ELSE u END AS universe_code,
    CASE WHEN raw IS NULL OR c = '' THEN 'JPY' WHEN c IN ('円', 'YEN', 'JPN', 'JPY') THEN 'JPY'
         WHEN c IN ('NT$', 'NTD', 'TWD') THEN 'TWD' WHEN c IN ('WBTC', 'XBT') THEN 'BTC' ELSE c END AS csv_code,
    CASE WHEN m IN ('JPY', 'YEN', 'JPN') THEN 'JPY' WHEN m IN ('TWD', 'NTD') THEN 'TWD'
         WHEN m IN ('BTC', 'WBTC', 'XBT') THEN 'BTC' ELSE m END AS manual_code
FROM forms
