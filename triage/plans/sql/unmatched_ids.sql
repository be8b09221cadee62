-- Ids found in only one of the two inputs.
WITH m AS (SELECT DISTINCT id FROM messages WHERE id IS NOT NULL),
     c AS (SELECT DISTINCT id FROM categories WHERE id IS NOT NULL)
SELECT COALESCE(m.id, c.id) AS id,
       CASE WHEN c.id IS NULL THEN 'messages_only' ELSE 'categories_only' END AS side
FROM m FULL OUTER JOIN c ON m.id = c.id
WHERE m.id IS NULL OR c.id IS NULL
