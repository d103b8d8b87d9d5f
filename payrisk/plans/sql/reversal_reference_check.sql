-- needs: silver
SELECT r.transaction_id, r.reference_id,
       CASE WHEN o.transaction_id IS NULL THEN 'missing'
            WHEN o.transaction_id = r.transaction_id THEN 'self'
            WHEN r.user_id IS DISTINCT FROM o.user_id OR r.merchant_id IS DISTINCT FROM o.merchant_id
                 OR r.amount IS DISTINCT FROM o.amount OR r.currency IS DISTINCT FROM o.currency THEN 'mismatch'
            ELSE 'ok' END AS "check",
       o.transaction_type AS referenced_type, o.status AS referenced_status
FROM silver_txn r LEFT JOIN silver_txn o ON o.transaction_id = r.reference_id
WHERE r.transaction_type = 'reversa'
