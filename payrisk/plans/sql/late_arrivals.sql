-- needs: silver
SELECT transaction_id, transaction_date, landed_at,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - transaction_date AS INTEGER) AS days_late
FROM silver_txn_landed
WHERE CAST(timezone('UTC', landed_at) AS DATE) - transaction_date > 7
