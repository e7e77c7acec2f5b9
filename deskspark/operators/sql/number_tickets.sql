-- Next ticket number per creation request of an existing project.
WITH r AS (SELECT DISTINCT ON (seq) * FROM new_tickets),
top AS (
  SELECT regexp_extract(ticket_number, '^BITM-(.*)-([0-9]+)$', 1) AS code,
         max(TRY_CAST(regexp_extract(ticket_number, '^BITM-(.*)-([0-9]+)$', 2) AS BIGINT)) AS top
  FROM tickets WHERE regexp_extract(ticket_number, '^BITM-(.*)-([0-9]+)$', 2) <> '' GROUP BY 1
)
SELECT r.seq, r.project_id,
       'BITM-' || p.code || '-' || lpad(CAST(coalesce(top.top, 0) + row_number() OVER (PARTITION BY r.project_id ORDER BY r.seq) AS VARCHAR),
                                        CAST(greatest(4, length(CAST(coalesce(top.top, 0) + row_number() OVER (PARTITION BY r.project_id ORDER BY r.seq) AS VARCHAR))) AS INTEGER), '0') AS ticket_number
FROM r JOIN projects p ON p.id = r.project_id LEFT JOIN top ON top.code = p.code
