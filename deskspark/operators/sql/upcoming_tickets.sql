-- Open tickets due by 2025-12-31 + 7 days: per user (created), per engineer (assigned), one admin list.
WITH open AS (
  SELECT t.*, p.name AS project_name FROM tickets t JOIN projects p ON p.id = t.project_id
  WHERE t.requested_end_date IS NOT NULL AND t.requested_end_date <= DATE '2025-12-31' + INTERVAL 7 DAY
    AND t.status IS NOT NULL AND t.status NOT IN ('complete', 'closed')
)
SELECT * FROM (
  SELECT 'user' AS viewer_role, v.id AS viewer_id,
         CAST(row_number() OVER (PARTITION BY v.id ORDER BY o.requested_end_date, o.id) AS INTEGER) AS rank,
         o.id AS ticket_id, o.ticket_number, o.title, o.status, o.requested_end_date, o.project_name,
         CAST(NULL AS VARCHAR) AS creator_name, CAST(NULL AS VARCHAR) AS assigned_engineer_name
  FROM open o JOIN users v ON v.id = o.creator_id AND v.role = 'user'
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'engineer' AS viewer_role, v.id AS viewer_id,
         CAST(row_number() OVER (PARTITION BY v.id ORDER BY o.requested_end_date, o.id) AS INTEGER) AS rank,
         o.id AS ticket_id, o.ticket_number, o.title, o.status, o.requested_end_date, o.project_name,
         c.username AS creator_name, CAST(NULL AS VARCHAR) AS assigned_engineer_name
  FROM open o JOIN users c ON c.id = o.creator_id JOIN users v ON v.id = o.assigned_engineer_id AND v.role = 'engineer'
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'super_admin' AS viewer_role, CAST(NULL AS BIGINT) AS viewer_id,
         CAST(row_number() OVER (ORDER BY o.requested_end_date, o.id) AS INTEGER) AS rank,
         o.id AS ticket_id, o.ticket_number, o.title, o.status, o.requested_end_date, o.project_name,
         c.username AS creator_name, a.username AS assigned_engineer_name
  FROM open o JOIN users c ON c.id = o.creator_id LEFT JOIN users a ON a.id = o.assigned_engineer_id
) WHERE rank <= 10
