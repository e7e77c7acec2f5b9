-- Tickets per tenant (the project owner's master) and exact status.
SELECT o.user_master_id AS master_id, t.status, count(*) AS count
FROM tickets t JOIN projects p ON p.id = t.project_id JOIN users o ON o.id = p.owner_id
WHERE o.user_master_id IS NOT NULL GROUP BY 1, 2
