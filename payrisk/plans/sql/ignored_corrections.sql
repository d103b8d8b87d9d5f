-- needs: silver
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, file_row) AS rn_first,
            row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, source_file DESC, file_row DESC) AS rn_last
  FROM clean_txn WHERE transaction_id IS NOT NULL
), versions AS (
  SELECT transaction_id, count(*) AS versions FROM (
    SELECT DISTINCT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
           transaction_date, status, reference_id FROM clean_txn WHERE transaction_id IS NOT NULL)
  GROUP BY transaction_id HAVING count(*) >= 2
)
SELECT v.transaction_id, v.versions, f.amount AS first_amount, f.status AS first_status,
       l.amount AS last_amount, l.status AS last_status, f.landed_at AS first_landed_at, l.landed_at AS last_landed_at
FROM versions v JOIN ranked f ON f.transaction_id = v.transaction_id AND f.rn_first = 1
JOIN ranked l ON l.transaction_id = v.transaction_id AND l.rn_last = 1
