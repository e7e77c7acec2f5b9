-- Hours until staff first answered a ticket, per customer master and creation month.
WITH w AS (
  SELECT o.user_master_id AS master_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
         (SELECT min(date_diff('microsecond', t.created_at, c.created_at)) / 3.6e9
          FROM comments c JOIN users a ON a.id = c.author_id
          WHERE c.ticket_id = t.id AND c.created_at >= t.created_at AND a.role IN ('engineer', 'super_admin')) AS hours
  FROM tickets t LEFT JOIN projects p ON p.id = t.project_id LEFT JOIN users o ON o.id = p.owner_id
  WHERE t.created_at IS NOT NULL
)
SELECT master_id, month, count(*) AS ticket_count, count(hours) AS answered_count, avg(hours) AS mean_hours,
       quantile_disc(hours, 0.9) AS p90_hours
FROM w GROUP BY ALL
