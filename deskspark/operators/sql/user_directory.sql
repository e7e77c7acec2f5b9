-- Accounts without tokens or approval flags.
SELECT id, username, email, role, level, is_verified, user_master_id, created_at FROM users
