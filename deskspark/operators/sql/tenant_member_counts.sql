-- Members and verified members per master account.
SELECT m.id AS master_id, count(u.id) AS total_users, count(CASE WHEN u.is_verified THEN 1 END) AS verified_users
FROM users m LEFT JOIN users u ON u.user_master_id = m.id WHERE m.role = 'user_master' GROUP BY m.id
