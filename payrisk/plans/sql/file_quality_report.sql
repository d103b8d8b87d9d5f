-- needs: silver
, firsts AS (SELECT source_file, file_row FROM dedup_txn)
SELECT t.source_file, max(t.landed_at) AS landed_at, count(*) AS rows,
       count_if(t.rejection_reason IS NOT NULL) AS rejected,
       count(*) - count(DISTINCT CASE WHEN f.file_row IS NOT NULL THEN t.file_row END) AS dropped_repeats,
       count(DISTINCT CASE WHEN f.file_row IS NOT NULL AND t.rejection_reason IS NULL THEN t.file_row END) AS accepted
FROM txn_checked t LEFT JOIN firsts f ON t.source_file = f.source_file AND t.file_row = f.file_row
GROUP BY t.source_file
