-- Tickets each non-staff account created or is assigned.
SELECT DISTINCT u.id AS viewer_id, t.id AS ticket_id
FROM users u JOIN tickets t ON t.creator_id = u.id OR t.assigned_engineer_id = u.id
WHERE u.role IS NULL OR u.role NOT IN ('super_admin', 'engineer')
