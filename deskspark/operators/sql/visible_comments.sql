-- Comments on tickets each non-staff account may read.
SELECT DISTINCT u.id AS viewer_id, c.id AS comment_id
FROM users u JOIN tickets t ON t.creator_id = u.id OR t.assigned_engineer_id = u.id
JOIN comments c ON c.ticket_id = t.id
WHERE u.role IS NULL OR u.role NOT IN ('super_admin', 'engineer')
