-- Comments with an existing author, numbered oldest first within their ticket.
SELECT c.ticket_id, CAST(row_number() OVER (PARTITION BY c.ticket_id ORDER BY c.created_at NULLS LAST, c.id) AS INTEGER) AS position,
       c.id, c.author_id, u.username AS author_name, c.content, c.attachment_path, c.attachment_name, c.created_at
FROM comments c JOIN users u ON u.id = c.author_id
