-- Per account: assigned tickets for engineers, created tickets for other roles.
SELECT v.id AS viewer_id, t.id, t.ticket_number, t.title, t.severity, t.status, t.created_at,
       p.name AS project_name, p.code AS project_code, c.username AS creator_name, a.username AS assigned_engineer_name
FROM users v JOIN tickets t ON (v.role = 'engineer' AND t.assigned_engineer_id = v.id)
                            OR (v.role IS DISTINCT FROM 'engineer' AND t.creator_id = v.id)
JOIN projects p ON p.id = t.project_id JOIN users c ON c.id = t.creator_id
LEFT JOIN users a ON a.id = t.assigned_engineer_id
