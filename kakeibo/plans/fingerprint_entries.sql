-- Idempotency key of each priced manual entry: MD5 of 'manual' and its normalised fields.
WITH v AS (
WITH t AS (
    SELECT request_id, item_no,
        nullif(regexp_replace(trade_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS trade_date,
        nullif(regexp_replace(account_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS account_name,
        upper(regexp_replace(flow_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS flow,
        coalesce(nullif(regexp_replace(category_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''),
                 nullif(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS category_name,
        coalesce(nullif(regexp_replace(category2_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''),
                 nullif(regexp_replace(category2, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) AS category2_name,
        regexp_replace(amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS amount_text,
        regexp_replace(upper(regexp_replace(currency, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '[^A-Z]', '', 'g') AS letters,
        regexp_replace(rate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS rate_text,
        nullif(regexp_replace(content, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS content,
        nullif(regexp_replace(memo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS memo,
        nullif(regexp_replace(segment, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS seg
    FROM entries
),
n AS (
    SELECT request_id, item_no, trade_date, account_name,
        CASE WHEN flow IN ('IN', 'OUT', 'CF_IN', 'CF_OUT') THEN flow
             WHEN flow IN ('CF', 'CASHFLOW', 'キャッシュフロー') THEN 'CF_IN' END AS flow_type,
        category_name, category2_name,
        CASE WHEN regexp_matches(amount_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?$')
             THEN TRY_CAST(amount_text AS DECIMAL(20,8)) END AS amount,
        CASE WHEN letters IN ('JPY', 'YEN', 'JPN') THEN 'JPY' WHEN letters IN ('TWD', 'NTD') THEN 'TWD'
             WHEN letters IN ('BTC', 'WBTC', 'XBT') THEN 'BTC' ELSE nullif(letters, '') END AS currency,
        CASE WHEN regexp_matches(rate_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?$')
             THEN TRY_CAST(rate_text AS DECIMAL(20,8)) END AS rate,
        content, memo,
        CASE WHEN seg IN ('corporate', '法人資産') THEN 'corporate' WHEN seg IN ('personal', '個人資産') THEN 'personal'
             WHEN seg IN ('corporate_invest', '法人投資') THEN 'corporate_invest'
             WHEN seg IN ('personal_invest', '個人投資') THEN 'personal_invest' END AS segment
    FROM t
)
SELECT *,
    CASE WHEN NOT coalesce(regexp_matches(trade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false) THEN 'trade_date'
         WHEN account_name IS NULL THEN 'account_name'
         WHEN flow_type IS NULL THEN 'flow_type'
         WHEN amount IS NULL OR amount <= 0 THEN 'amount'
         WHEN currency IS NULL THEN 'currency' END AS error
FROM n
),
usd AS (SELECT month_start, rate_month_avg AS u FROM fx_rates WHERE currency = 'USD'),
ok AS (
    SELECT v.*, TRY_CAST(substr(trade_date, 1, 7) || '-01' AS DATE) AS m FROM v WHERE error IS NULL
),
priced AS (
    SELECT ok.*,
        CASE WHEN rate IS NOT NULL THEN rate
             WHEN currency = 'JPY' THEN CAST(1 AS DECIMAL(20,8))
             WHEN currency IN ('USDT', 'USDC') THEN (SELECT u FROM usd WHERE usd.month_start = ok.m)
             WHEN currency IN ('BTC', 'ETH') THEN
                 (SELECT CAST(c.usd_month_avg * usd.u AS DECIMAL(20,8)) FROM crypto_rates c
                    JOIN usd ON usd.month_start = c.month_start WHERE c.symbol = ok.currency AND c.month_start = ok.m)
             ELSE (SELECT rate_month_avg FROM fx_rates f WHERE f.currency = ok.currency AND f.month_start = ok.m)
        END AS used
    FROM ok
)
SELECT request_id, item_no,
       md5(concat_ws(':', 'manual',
           coalesce(trade_date, ''),
           coalesce(account_name, ''),
           coalesce(flow_type, ''),
           coalesce(category_name, ''),
           coalesce(category2_name, ''),
           coalesce(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(currency, ''),
           coalesce(regexp_replace(regexp_replace(CAST(used AS VARCHAR), '0+$', ''), '\.$', ''), ''),
           coalesce(content, ''),
           coalesce(memo, ''),
           coalesce(segment, ''))) AS source_hash
FROM priced WHERE used > 0
