-- Assigned tickets per assignee and exact status.
SELECT assigned_engineer_id AS engineer_id, status, count(*) AS count
FROM tickets WHERE assigned_engineer_id IS NOT NULL GROUP BY 1, 2
