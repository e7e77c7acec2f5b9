-- Verified accounts per exact role.
SELECT role, count(*) AS count FROM users WHERE is_verified GROUP BY role
