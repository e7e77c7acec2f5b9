-- Every violation of the tickets table's declared rules.
SELECT id, col AS "column", 'not_null' AS rule FROM (
  SELECT id, unnest(['ticket_number', 'project_id', 'creator_id', 'title', 'issue_type', 'severity', 'description']) AS col,
         unnest([ticket_number IS NULL, project_id IS NULL, creator_id IS NULL, title IS NULL, issue_type IS NULL,
                 severity IS NULL, description IS NULL]) AS bad FROM tickets) WHERE bad
UNION ALL
SELECT id, col, 'length' FROM (
  SELECT id, unnest(['ticket_number', 'title', 'issue_type', 'severity', 'product_name', 'product_version', 'os_info', 'fix_level', 'status']) AS col,
         unnest([length(ticket_number) > 50, length(title) > 200, length(issue_type) > 50, length(severity) > 20,
                 length(product_name) > 100, length(product_version) > 50, length(os_info) > 100, length(fix_level) > 50,
                 length(status) > 20]) AS bad FROM tickets) WHERE bad
UNION ALL
SELECT id, 'ticket_number', 'unique' FROM tickets
WHERE ticket_number IN (SELECT ticket_number FROM tickets GROUP BY ticket_number HAVING count(*) > 1)
UNION ALL
SELECT id, 'project_id', 'foreign_key' FROM tickets WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects)
UNION ALL
SELECT id, 'creator_id', 'foreign_key' FROM tickets WHERE creator_id IS NOT NULL AND creator_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT id, 'assigned_engineer_id', 'foreign_key' FROM tickets
WHERE assigned_engineer_id IS NOT NULL AND assigned_engineer_id NOT IN (SELECT id FROM users)
