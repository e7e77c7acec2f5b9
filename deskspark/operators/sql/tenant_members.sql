-- Member accounts of each master account.
SELECT m.id AS master_id, u.id, u.username, u.email, u.role, u.level, u.is_verified, u.created_at
FROM users m JOIN users u ON u.user_master_id = m.id WHERE m.role = 'user_master'
