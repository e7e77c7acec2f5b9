-- Projects with an existing owner and the owner's name.
SELECT p.*, u.username AS owner_name FROM projects p JOIN users u ON u.id = p.owner_id
