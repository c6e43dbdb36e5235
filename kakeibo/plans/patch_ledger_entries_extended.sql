-- Patches with the later rules: four flows, '' clears category, category2, amount and rate;
-- the yen amount follows the last amount/rate patch whose factors (a cleared one taking its previous value) are set.
WITH steps AS (
    SELECT p.id, p.received_at, p.patch_id,
        CASE WHEN p.amount IS NOT NULL AND p.amount <> '' THEN TRY_CAST(p.amount AS DECIMAL(20,8))
             ELSE CASE WHEN EXISTS (SELECT 1 FROM patches y WHERE y.id = p.id AND y.amount IS NOT NULL AND (y.received_at, y.patch_id) < (p.received_at, p.patch_id)) THEN (SELECT TRY_CAST(nullif(y.amount, '') AS DECIMAL(20,8)) FROM patches y WHERE y.id = p.id AND y.amount IS NOT NULL AND (y.received_at, y.patch_id) < (p.received_at, p.patch_id) ORDER BY y.received_at DESC, y.patch_id DESC LIMIT 1) ELSE l.amount END END AS a,
        CASE WHEN p.rate IS NOT NULL AND p.rate <> '' THEN TRY_CAST(p.rate AS DECIMAL(20,8))
             ELSE CASE WHEN EXISTS (SELECT 1 FROM patches y WHERE y.id = p.id AND y.rate IS NOT NULL AND (y.received_at, y.patch_id) < (p.received_at, p.patch_id)) THEN (SELECT TRY_CAST(nullif(y.rate, '') AS DECIMAL(20,8)) FROM patches y WHERE y.id = p.id AND y.rate IS NOT NULL AND (y.received_at, y.patch_id) < (p.received_at, p.patch_id) ORDER BY y.received_at DESC, y.patch_id DESC LIMIT 1) ELSE l.rate END END AS r
    FROM patches p JOIN ledger l ON l.id = p.id
    WHERE p.amount IS NOT NULL OR p.rate IS NOT NULL
),
yen AS (
    SELECT id, arg_max(CAST(round(a * r, 4) AS DECIMAL(20,4)), (received_at, patch_id)) AS jpy
    FROM steps WHERE a IS NOT NULL AND r IS NOT NULL GROUP BY id
),
applied AS (
    SELECT l.id, CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.trade_date IS NOT NULL AND x.trade_date <> '') THEN (SELECT CAST(try_strptime(x.trade_date, '%Y-%m-%d') AS DATE) FROM patches x WHERE x.id = l.id AND x.trade_date IS NOT NULL AND x.trade_date <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.trade_date END AS trade_date,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.account IS NOT NULL AND x.account <> '') THEN (SELECT x.account FROM patches x WHERE x.id = l.id AND x.account IS NOT NULL AND x.account <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.account_name END AS account_name,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.flow_type IN ('IN', 'OUT', 'CF_IN', 'CF_OUT')) THEN (SELECT x.flow_type FROM patches x WHERE x.id = l.id AND x.flow_type IN ('IN', 'OUT', 'CF_IN', 'CF_OUT') ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.flow_type END AS flow_type,
       l.category_id AS category_id,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.category_name IS NOT NULL) THEN (SELECT nullif(x.category_name, '') FROM patches x WHERE x.id = l.id AND x.category_name IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.category_name END AS category_name,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.category2_name IS NOT NULL) THEN (SELECT nullif(x.category2_name, '') FROM patches x WHERE x.id = l.id AND x.category2_name IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.category2_name END AS category2_name,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.amount IS NOT NULL) THEN (SELECT TRY_CAST(nullif(x.amount, '') AS DECIMAL(20,8)) FROM patches x WHERE x.id = l.id AND x.amount IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.amount END AS amount,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.currency IS NOT NULL AND x.currency <> '') THEN (SELECT x.currency FROM patches x WHERE x.id = l.id AND x.currency IS NOT NULL AND x.currency <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.currency END AS currency,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.rate IS NOT NULL) THEN (SELECT TRY_CAST(nullif(x.rate, '') AS DECIMAL(20,8)) FROM patches x WHERE x.id = l.id AND x.rate IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.rate END AS rate,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.content IS NOT NULL) THEN (SELECT x.content FROM patches x WHERE x.id = l.id AND x.content IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.content END AS content,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.memo IS NOT NULL) THEN (SELECT x.memo FROM patches x WHERE x.id = l.id AND x.memo IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.memo END AS memo,
       l.source AS source,
       l.source_hash AS source_hash,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.segment IS NOT NULL AND x.segment <> '') THEN (SELECT x.segment FROM patches x WHERE x.id = l.id AND x.segment IS NOT NULL AND x.segment <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.segment END AS segment,
       l.jpy_amount AS old_jpy
    FROM ledger l
)
SELECT a.id, trade_date, account_name, flow_type, category_id, category_name, category2_name, amount, currency, rate,
       coalesce(y.jpy, old_jpy) AS jpy_amount, content, memo, source, source_hash, segment
FROM applied a LEFT JOIN yen y ON y.id = a.id
