-- Products whose master exists, with the master's name.
SELECT pi.*, u.username AS user_master_name FROM product_info pi JOIN users u ON u.id = pi.user_master_id
