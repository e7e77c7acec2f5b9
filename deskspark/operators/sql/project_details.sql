-- Project-read requests with an outcome, and the project with owner name and ticket count.
WITH p AS (
  SELECT p.id, p.owner_id, p.name, p.code, p.status, u.username AS owner_name,
         (SELECT count(*) FROM tickets t WHERE t.project_id = p.id) AS ticket_count
  FROM projects p JOIN users u ON u.id = p.owner_id
), r AS (
  SELECT q.seq, q.target_id,
         CASE WHEN u.id IS NULL THEN 'unknown_actor' WHEN p.id IS NULL THEN 'not_found'
              WHEN p.owner_id = q.actor_id OR u.role IN ('super_admin', 'engineer') THEN 'ok' ELSE 'forbidden' END AS outcome,
         p.*
  FROM view_requests q LEFT JOIN users u ON u.id = q.actor_id LEFT JOIN p ON p.id = q.target_id
  WHERE q.resource = 'project' AND q.action = 'read'
)
SELECT seq, outcome, target_id AS project_id, CASE WHEN outcome = 'ok' THEN name END AS name,
       CASE WHEN outcome = 'ok' THEN code END AS code, CASE WHEN outcome = 'ok' THEN status END AS status,
       CASE WHEN outcome = 'ok' THEN owner_name END AS owner_name, CASE WHEN outcome = 'ok' THEN ticket_count END AS ticket_count
FROM r
