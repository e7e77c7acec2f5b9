-- Every violation of the users table's declared rules.
SELECT id, col AS "column", 'not_null' AS rule FROM (
  SELECT id, unnest(['username', 'email', 'role', 'level', 'is_verified']) AS col,
         unnest([username IS NULL, email IS NULL, role IS NULL, level IS NULL, is_verified IS NULL]) AS bad FROM users) WHERE bad
UNION ALL
SELECT id, col, 'length' FROM (
  SELECT id, unnest(['username', 'email', 'role', 'verification_token']) AS col,
         unnest([length(username) > 50, length(email) > 100, length(role) > 20, length(verification_token) > 255]) AS bad
  FROM users) WHERE bad
UNION ALL
SELECT id, 'username', 'unique' FROM users WHERE username IN (SELECT username FROM users GROUP BY username HAVING count(*) > 1)
UNION ALL
SELECT id, 'email', 'unique' FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
