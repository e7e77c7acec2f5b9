-- Admission of each upload: count, type and size rules; one refusal fails the request.
WITH f AS (SELECT DISTINCT ON (seq) * FROM uploads),
own AS (
  SELECT *, CASE WHEN mimetype NOT IN ('image/jpeg', 'image/png', 'image/gif', 'application/pdf', 'application/msword',
                        'application/vnd.openxmlformats-officedocument.wordprocessingml.document', 'application/vnd.ms-excel',
                        'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet', 'text/plain', 'text/csv') THEN 'type'
                 WHEN size > 10485760 THEN 'size' END AS own_reason,
         count(*) OVER (PARTITION BY request_id) AS files
  FROM f
), req AS (
  SELECT *, count(own_reason) OVER (PARTITION BY request_id) AS bad FROM own
)
SELECT seq, request_id,
       CASE WHEN files > 10 THEN 'count' WHEN own_reason IS NOT NULL THEN own_reason WHEN bad > 0 THEN 'request' END IS NULL AS admitted,
       CASE WHEN files > 10 THEN 'count' WHEN own_reason IS NOT NULL THEN own_reason WHEN bad > 0 THEN 'request' END AS reason
FROM req
