-- Tickets with project, creator and assignee names; project and creator must exist.
SELECT t.*, p.name AS project_name, p.code AS project_code, c.username AS creator_name, a.username AS assigned_engineer_name
FROM tickets t JOIN projects p ON p.id = t.project_id JOIN users c ON c.id = t.creator_id
LEFT JOIN users a ON a.id = t.assigned_engineer_id
