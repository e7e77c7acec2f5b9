-- Rows of each desk table per customer master; repeated notifications count once.
WITH u AS (
  SELECT a.id, CASE WHEN a.role = 'user_master' THEN a.id ELSE m.id END AS customer_id
  FROM users a LEFT JOIN users m ON m.id = a.user_master_id AND m.role = 'user_master'
), p AS (SELECT x.id, u.customer_id FROM projects x LEFT JOIN u ON u.id = x.owner_id),
t AS (SELECT x.id, p.customer_id FROM tickets x LEFT JOIN p ON p.id = x.project_id)
SELECT customer_id, table_name, count(*) AS row_count FROM (
  SELECT customer_id, 'users' AS table_name FROM u
  UNION ALL SELECT customer_id, 'projects' FROM p
  UNION ALL SELECT customer_id, 'tickets' FROM t
  UNION ALL SELECT t.customer_id, 'comments' FROM comments x LEFT JOIN t ON t.id = x.ticket_id
  UNION ALL SELECT u.customer_id, 'product_info' FROM product_info x LEFT JOIN u ON u.id = x.user_master_id
  UNION ALL SELECT u.customer_id, 'notifications' FROM (SELECT DISTINCT * FROM notifications) x LEFT JOIN u ON u.id = x.user_id
) GROUP BY ALL
