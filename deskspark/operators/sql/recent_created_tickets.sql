-- The five newest tickets per creator among tickets of existing projects.
SELECT * FROM (
  SELECT t.creator_id, CAST(row_number() OVER (PARTITION BY t.creator_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC) AS INTEGER) AS rank,
         t.id AS ticket_id, t.ticket_number, t.title, t.status, t.created_at, p.name AS project_name, p.code AS project_code
  FROM tickets t JOIN projects p ON p.id = t.project_id
) WHERE rank <= 5
