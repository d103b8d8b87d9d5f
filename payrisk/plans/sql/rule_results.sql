-- needs: silver
SELECT dataset, rule, CAST(passed_records AS BIGINT) AS passed_records, CAST(failed_records AS BIGINT) AS failed_records FROM (
SELECT 'silver_transactions' AS dataset, 'valid_transaction_id' AS rule, count_if(r_transaction_id) AS passed_records, count_if(NOT r_transaction_id) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_user_id' AS rule, count_if(r_user_id) AS passed_records, count_if(NOT r_user_id) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_merchant_id' AS rule, count_if(r_merchant_id) AS passed_records, count_if(NOT r_merchant_id) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_channel' AS rule, count_if(r_channel) AS passed_records, count_if(NOT r_channel) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_transaction_type' AS rule, count_if(r_transaction_type) AS passed_records, count_if(NOT r_transaction_type) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_amount' AS rule, count_if(r_amount) AS passed_records, count_if(NOT r_amount) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_currency' AS rule, count_if(r_currency) AS passed_records, count_if(NOT r_currency) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_transaction_date' AS rule, count_if(r_transaction_date) AS passed_records, count_if(NOT r_transaction_date) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions' AS dataset, 'valid_status' AS rule, count_if(r_status) AS passed_records, count_if(NOT r_status) AS failed_records FROM dedup_txn
UNION ALL SELECT 'silver_transactions', 'valid_reversal_reference', count_if(r_reversal), count_if(NOT r_reversal) FROM dedup_txn
UNION ALL SELECT 'silver_merchants', 'valid_merchant_id', count_if(r_merchant_id), count_if(NOT r_merchant_id) FROM dedup_mer
UNION ALL SELECT 'silver_merchants', 'valid_merchant_name', count_if(r_merchant_name), count_if(NOT r_merchant_name) FROM dedup_mer
UNION ALL SELECT 'silver_merchants', 'valid_category', count_if(r_category), count_if(NOT r_category) FROM dedup_mer
UNION ALL SELECT 'silver_merchants', 'valid_country', count_if(r_country), count_if(NOT r_country) FROM dedup_mer
UNION ALL SELECT 'silver_merchants', 'valid_affiliation_date', count_if(r_affiliation_date), count_if(NOT r_affiliation_date) FROM dedup_mer
UNION ALL SELECT 'silver_merchants', 'valid_merchant_status', count_if(r_status), count_if(NOT r_status) FROM dedup_mer
UNION ALL SELECT 'silver_merchants', 'valid_risk_level', count_if(r_risk_level), count_if(NOT r_risk_level) FROM dedup_mer
UNION ALL SELECT 'silver_users', 'valid_user_id', count_if(r_user_id), count_if(NOT r_user_id) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_full_name', count_if(r_full_name), count_if(NOT r_full_name) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_document_id', count_if(r_document_id), count_if(NOT r_document_id) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_email', count_if(r_email), count_if(NOT r_email) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_phone', count_if(r_phone), count_if(NOT r_phone) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_country', count_if(r_country), count_if(NOT r_country) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_segment', count_if(r_segment), count_if(NOT r_segment) FROM dedup_usr
UNION ALL SELECT 'silver_users', 'valid_registration_date', count_if(r_registration_date), count_if(NOT r_registration_date) FROM dedup_usr
)
