-- Engineer performance over tickets created in 2025 (both bounds inclusive; the end is midnight of 2025-12-31).
SELECT u.id, u.username, u.email, count(*) AS total_tickets,
       count(CASE WHEN t.status = 'complete' THEN 1 END) AS completed_tickets,
       count(CASE WHEN t.status = 'closed' THEN 1 END) AS closed_tickets,
       avg(t.actual_end_date - t.created_date) AS avg_completion_days
FROM users u JOIN tickets t ON t.assigned_engineer_id = u.id
WHERE u.role = 'engineer' AND u.is_verified
  AND t.created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
GROUP BY u.id, u.username, u.email
