-- needs: silver
SELECT 'merchant' AS kind, t.merchant_id AS missing_id, count(*) AS transaction_count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount, min(t.transaction_date) AS first_date, max(t.transaction_date) AS last_date
FROM silver_txn t WHERE NOT EXISTS (SELECT 1 FROM silver_mer m WHERE m.merchant_id = t.merchant_id)
GROUP BY t.merchant_id
UNION ALL
SELECT 'user', t.user_id, count(*), CAST(sum(t.amount) AS DECIMAL(28,2)), min(t.transaction_date), max(t.transaction_date)
FROM silver_txn t WHERE NOT EXISTS (SELECT 1 FROM silver_usr u WHERE u.user_id = t.user_id)
GROUP BY t.user_id
