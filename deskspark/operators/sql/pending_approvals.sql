-- Verified accounts awaiting approval: masters for the admin list, members for their master.
SELECT CAST(NULL AS BIGINT) AS approver_id, id, username, email, created_at FROM users
WHERE role = 'user_master' AND is_verified AND is_approved_by_super_admin = false
UNION ALL
SELECT m.id, u.id, u.username, u.email, u.created_at FROM users u JOIN users m ON m.id = u.user_master_id AND m.role = 'user_master'
WHERE u.role = 'user' AND u.is_verified AND u.is_approved_by_user_master = false
