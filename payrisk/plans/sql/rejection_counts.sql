-- needs: silver
SELECT source_name, rejection_reason, count(*) AS rejected_records
FROM (SELECT 'transactions' AS source_name, rejection_reason FROM txn_checked WHERE rejection_reason IS NOT NULL
      UNION ALL SELECT 'merchants', rejection_reason FROM mer_checked WHERE rejection_reason IS NOT NULL
      UNION ALL SELECT 'users', rejection_reason FROM usr_checked WHERE rejection_reason IS NOT NULL)
GROUP BY ALL
