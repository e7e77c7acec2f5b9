-- Installed and monitored products per master account.
SELECT m.id AS master_id, count(pi.id) AS total_products,
       count(CASE WHEN pi.monitoring_solution THEN 1 END) AS monitoring_products
FROM users m LEFT JOIN product_info pi ON pi.user_master_id = m.id WHERE m.role = 'user_master' GROUP BY m.id
