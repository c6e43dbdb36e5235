-- The ledger after applying patches in (received_at, patch_id) order: each field takes its last applying patch.
WITH applied AS (
    SELECT l.id, CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.trade_date IS NOT NULL AND x.trade_date <> '') THEN (SELECT CAST(try_strptime(x.trade_date, '%Y-%m-%d') AS DATE) FROM patches x WHERE x.id = l.id AND x.trade_date IS NOT NULL AND x.trade_date <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.trade_date END AS trade_date,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.account IS NOT NULL AND x.account <> '') THEN (SELECT x.account FROM patches x WHERE x.id = l.id AND x.account IS NOT NULL AND x.account <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.account_name END AS account_name,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.flow_type IN ('IN', 'OUT')) THEN (SELECT x.flow_type FROM patches x WHERE x.id = l.id AND x.flow_type IN ('IN', 'OUT') ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.flow_type END AS flow_type,
       l.category_id AS category_id,
       l.category_name AS category_name,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.category2_name IS NOT NULL AND x.category2_name <> '') THEN (SELECT x.category2_name FROM patches x WHERE x.id = l.id AND x.category2_name IS NOT NULL AND x.category2_name <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.category2_name END AS category2_name,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.amount IS NOT NULL AND x.amount <> '') THEN (SELECT TRY_CAST(x.amount AS DECIMAL(20,8)) FROM patches x WHERE x.id = l.id AND x.amount IS NOT NULL AND x.amount <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.amount END AS amount,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.currency IS NOT NULL AND x.currency <> '') THEN (SELECT x.currency FROM patches x WHERE x.id = l.id AND x.currency IS NOT NULL AND x.currency <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.currency END AS currency,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.rate IS NOT NULL AND x.rate <> '') THEN (SELECT TRY_CAST(x.rate AS DECIMAL(20,8)) FROM patches x WHERE x.id = l.id AND x.rate IS NOT NULL AND x.rate <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.rate END AS rate,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.content IS NOT NULL) THEN (SELECT x.content FROM patches x WHERE x.id = l.id AND x.content IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.content END AS content,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.memo IS NOT NULL) THEN (SELECT x.memo FROM patches x WHERE x.id = l.id AND x.memo IS NOT NULL ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.memo END AS memo,
       l.source AS source,
       l.source_hash AS source_hash,
       CASE WHEN EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.segment IS NOT NULL AND x.segment <> '') THEN (SELECT x.segment FROM patches x WHERE x.id = l.id AND x.segment IS NOT NULL AND x.segment <> '' ORDER BY x.received_at DESC, x.patch_id DESC LIMIT 1) ELSE l.segment END AS segment,
       l.jpy_amount AS old_jpy,
       EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.amount IS NOT NULL AND x.amount <> '') OR EXISTS (SELECT 1 FROM patches x WHERE x.id = l.id AND x.rate IS NOT NULL AND x.rate <> '') AS factors_patched
    FROM ledger l
)
SELECT id, trade_date, account_name, flow_type, category_id, category_name, category2_name, amount, currency, rate,
       CASE WHEN factors_patched THEN CAST(round(amount * rate, 4) AS DECIMAL(20,4)) ELSE old_jpy END AS jpy_amount,
       content, memo, source, source_hash, segment
FROM applied
