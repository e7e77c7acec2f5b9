-- Projects owned per account, zero when none.
SELECT u.id AS user_id, count(p.id) AS project_count
FROM users u LEFT JOIN projects p ON p.owner_id = u.id GROUP BY u.id
