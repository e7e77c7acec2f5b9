-- Verified engineers.
SELECT id, username, email, level, is_verified FROM users WHERE role = 'engineer' AND is_verified
