-- Assigned and completed tickets per engineer account, verified or not.
SELECT u.id AS engineer_id, u.username, count(t.id) AS assigned_tickets,
       count(CASE WHEN t.status = 'complete' THEN 1 END) AS completed_tickets
FROM users u LEFT JOIN tickets t ON t.assigned_engineer_id = u.id WHERE u.role = 'engineer' GROUP BY 1, 2
