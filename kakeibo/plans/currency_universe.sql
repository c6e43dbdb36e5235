-- Codes to price, classed by the enabled master rows, else by rule; JPY and blanks dropped.
WITH master AS (
    SELECT CASE WHEN c IN ('JPY', 'YEN', 'JPN') THEN 'JPY' WHEN c IN ('NT$', 'NTD', 'TWD') THEN 'TWD'
                WHEN c IN ('WBTC', 'XBT') THEN 'BTC' ELSE c END AS currency,
           CASE lower(type) WHEN 'crypto' THEN 'crypto' WHEN 'pegged_usd' THEN 'pegged_usd' ELSE 'fiat' END AS kind
    FROM (SELECT upper(regexp_replace(code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS c, type FROM currency_master
          WHERE coalesce(enabled, true))
    WHERE c <> ''
),
used AS (
    SELECT DISTINCT CASE WHEN c IN ('JPY', 'YEN', 'JPN') THEN 'JPY' WHEN c IN ('NT$', 'NTD', 'TWD') THEN 'TWD'
                         WHEN c IN ('WBTC', 'XBT') THEN 'BTC' ELSE c END AS currency
    FROM (SELECT upper(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS c
          FROM (SELECT currency AS x FROM ledger UNION ALL SELECT currency FROM fx_rates
                UNION ALL SELECT symbol FROM crypto_rates))
    WHERE c <> ''
)
SELECT DISTINCT currency, kind FROM (
    SELECT * FROM master
    UNION ALL
    SELECT currency, CASE WHEN currency IN ('BTC', 'ETH') THEN 'crypto'
                          WHEN currency IN ('USDT', 'USDC') THEN 'pegged_usd' ELSE 'fiat' END
    FROM used WHERE currency NOT IN (SELECT currency FROM master)
) WHERE currency <> 'JPY'
