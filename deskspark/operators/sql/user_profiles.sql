-- User-read requests: oneself, or anyone for admins; self check before existence.
WITH r AS (
  SELECT q.seq,
         CASE WHEN a.id IS NULL THEN 'unknown_actor'
              WHEN q.target_id <> q.actor_id AND a.role IS DISTINCT FROM 'super_admin' THEN 'forbidden'
              WHEN t.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
         t.id, t.username, t.email, t.role, t.level, t.is_verified, t.user_master_id, t.created_at
  FROM view_requests q LEFT JOIN users a ON a.id = q.actor_id LEFT JOIN users t ON t.id = q.target_id
  WHERE q.resource = 'user' AND q.action = 'read'
)
SELECT seq, outcome, CASE WHEN outcome = 'ok' THEN id END AS id, CASE WHEN outcome = 'ok' THEN username END AS username,
       CASE WHEN outcome = 'ok' THEN email END AS email, CASE WHEN outcome = 'ok' THEN role END AS role,
       CASE WHEN outcome = 'ok' THEN level END AS level, CASE WHEN outcome = 'ok' THEN is_verified END AS is_verified,
       CASE WHEN outcome = 'ok' THEN user_master_id END AS user_master_id, CASE WHEN outcome = 'ok' THEN created_at END AS created_at
FROM r
