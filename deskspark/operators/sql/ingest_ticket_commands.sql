-- Kept or quarantined, per distinct command seq.
WITH c AS (SELECT DISTINCT ON (seq) * FROM ticket_commands),
r AS (
  SELECT seq, CASE WHEN op IS NULL OR op NOT IN ('status', 'assign', 'approve') THEN 'bad_op'
                   WHEN (op = 'assign' AND engineer_id IS NULL) OR (op = 'approve' AND approval_type IS NULL) THEN 'missing_field'
              END AS reason FROM c
)
SELECT seq, reason IS NULL AS kept, reason FROM r
