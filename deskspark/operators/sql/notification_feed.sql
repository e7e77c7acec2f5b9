-- The 50 newest distinct notifications per user, with the related ticket number or project name.
WITH n AS (SELECT DISTINCT * FROM notifications WHERE user_id IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, ticket_id NULLS LAST, project_id NULLS LAST, title NULLS LAST, message NULLS LAST, is_read NULLS LAST, read_at NULLS LAST) AS INTEGER) AS rank FROM n
)
SELECT r.user_id, r.rank, r.id, r.ticket_id, r.project_id, r.title, r.message, r.is_read, r.read_at, r.created_at,
       CASE WHEN r.ticket_id IS NOT NULL THEN t.ticket_number ELSE p.name END AS related_item_name
FROM ranked r LEFT JOIN tickets t ON t.id = r.ticket_id LEFT JOIN projects p ON p.id = r.project_id
WHERE r.rank <= 50
