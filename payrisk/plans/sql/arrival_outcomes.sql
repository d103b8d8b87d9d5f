-- needs: silver
, ranked AS (
  SELECT source_file, file_row, rejection_reason,
         row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, file_row) AS rn
  FROM txn_checked
)
SELECT source_file, file_row,
       CASE WHEN rejection_reason IS NOT NULL THEN 'rejected' WHEN rn = 1 THEN 'accepted' ELSE 'dropped_repeat' END AS outcome,
       rejection_reason
FROM ranked
