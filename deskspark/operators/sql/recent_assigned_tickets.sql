-- The five newest assigned tickets per assignee, project and creator existing.
SELECT * FROM (
  SELECT t.assigned_engineer_id AS engineer_id,
         CAST(row_number() OVER (PARTITION BY t.assigned_engineer_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC) AS INTEGER) AS rank,
         t.id AS ticket_id, t.ticket_number, t.title, t.status, t.created_at, p.name AS project_name,
         p.code AS project_code, c.username AS creator_name
  FROM tickets t JOIN projects p ON p.id = t.project_id JOIN users c ON c.id = t.creator_id
  WHERE t.assigned_engineer_id IS NOT NULL
) WHERE rank <= 5
