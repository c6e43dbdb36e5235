-- Category names by id, '' when the id has none.
SELECT l.id, l.category_id, coalesce(c.category_name, '') AS category_label
FROM ledger l LEFT JOIN categories c ON c.id = l.category_id
