-- Assigned and completed tickets per assignee and project.
SELECT t.assigned_engineer_id AS engineer_id, p.id AS project_id, p.name AS project_name, count(*) AS ticket_count,
       count(CASE WHEN t.status = 'complete' THEN 1 END) AS completed_count
FROM tickets t JOIN projects p ON p.id = t.project_id
WHERE t.assigned_engineer_id IS NOT NULL GROUP BY 1, 2, 3
