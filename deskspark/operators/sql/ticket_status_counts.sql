-- All tickets per exact status.
SELECT status, count(*) AS count FROM tickets GROUP BY status
