-- Product-read requests with an outcome and the product with its master's name.
WITH p AS (
  SELECT pi.*, u.username AS user_master_name FROM product_info pi JOIN users u ON u.id = pi.user_master_id
), r AS (
  SELECT q.seq, q.target_id,
         CASE WHEN u.id IS NULL THEN 'unknown_actor' WHEN p.id IS NULL THEN 'not_found'
              WHEN p.user_master_id = q.actor_id OR u.role IN ('super_admin', 'engineer') THEN 'ok' ELSE 'forbidden' END AS outcome,
         p.*
  FROM view_requests q LEFT JOIN users u ON u.id = q.actor_id LEFT JOIN p ON p.id = q.target_id
  WHERE q.resource = 'product' AND q.action = 'read'
)
SELECT seq, outcome, target_id AS product_id, CASE WHEN outcome = 'ok' THEN product_name END AS product_name,
       CASE WHEN outcome = 'ok' THEN version END AS version, CASE WHEN outcome = 'ok' THEN eos_date END AS eos_date,
       CASE WHEN outcome = 'ok' THEN monitoring_solution END AS monitoring_solution,
       CASE WHEN outcome = 'ok' THEN user_master_name END AS user_master_name
FROM r
