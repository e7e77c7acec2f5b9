-- Ticket-read requests with an access outcome and the enriched ticket when allowed.
WITH t AS (
  SELECT t.id, t.creator_id, t.assigned_engineer_id, t.ticket_number, t.title, t.status, p.name AS project_name,
         p.code AS project_code, c.username AS creator_name, a.username AS assigned_engineer_name
  FROM tickets t JOIN projects p ON p.id = t.project_id JOIN users c ON c.id = t.creator_id
  LEFT JOIN users a ON a.id = t.assigned_engineer_id
), r AS (
  SELECT q.seq, q.target_id,
         CASE WHEN u.id IS NULL THEN 'unknown_actor' WHEN t.id IS NULL THEN 'not_found'
              WHEN t.creator_id = q.actor_id OR t.assigned_engineer_id IS NOT DISTINCT FROM q.actor_id
                   OR u.role IN ('super_admin', 'engineer') THEN 'ok' ELSE 'forbidden' END AS outcome,
         t.*
  FROM view_requests q LEFT JOIN users u ON u.id = q.actor_id LEFT JOIN t ON t.id = q.target_id
  WHERE q.resource = 'ticket' AND q.action = 'read'
)
SELECT seq, outcome, target_id AS ticket_id,
       CASE WHEN outcome = 'ok' THEN ticket_number END AS ticket_number, CASE WHEN outcome = 'ok' THEN title END AS title,
       CASE WHEN outcome = 'ok' THEN status END AS status, CASE WHEN outcome = 'ok' THEN project_name END AS project_name,
       CASE WHEN outcome = 'ok' THEN project_code END AS project_code, CASE WHEN outcome = 'ok' THEN creator_name END AS creator_name,
       CASE WHEN outcome = 'ok' THEN assigned_engineer_name END AS assigned_engineer_name
FROM r
