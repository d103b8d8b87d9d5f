-- needs: silver
SELECT 'transactions' AS source_name, rejection_reason, transaction_id AS record_id,
       transaction_id IN (SELECT transaction_id FROM silver_txn) AS in_silver
FROM txn_checked
WHERE rejection_reason IS NOT NULL AND r_transaction_id AND r_user_id AND r_merchant_id AND (r_channel OR channel = 'kiosk')
  AND r_transaction_type AND r_amount AND (r_currency OR currency = 'EUR') AND r_transaction_date AND r_status AND r_reversal
UNION ALL
SELECT 'merchants', rejection_reason, merchant_id, merchant_id IN (SELECT merchant_id FROM silver_mer)
FROM mer_checked
WHERE rejection_reason IS NOT NULL AND r_merchant_id AND r_merchant_name AND r_category AND (r_country OR country = 'BR')
  AND r_affiliation_date AND r_status AND r_risk_level
UNION ALL
SELECT 'users', rejection_reason, user_id, user_id IN (SELECT user_id FROM silver_usr)
FROM usr_checked
WHERE rejection_reason IS NOT NULL AND r_user_id AND r_full_name AND r_document_id AND r_email AND r_phone
  AND (r_country OR country = 'BR') AND r_segment AND r_registration_date
