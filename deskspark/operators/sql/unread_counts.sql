-- Distinct notifications with is_read exactly false, per account.
SELECT u.id AS user_id, count(n.user_id) AS unread_count
FROM users u LEFT JOIN (SELECT DISTINCT * FROM notifications WHERE is_read = false) n ON n.user_id = u.id
GROUP BY u.id
