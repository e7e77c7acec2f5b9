-- Tickets per creator and exact status, among tickets of existing projects.
SELECT t.creator_id, t.status, count(*) AS count
FROM tickets t JOIN projects p ON p.id = t.project_id GROUP BY t.creator_id, t.status
