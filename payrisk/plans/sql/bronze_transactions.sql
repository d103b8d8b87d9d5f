SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date,
       status, reference_id, 'transactions' AS _source_name, source_file AS _source_file,
       current_timestamp AS _ingestion_timestamp,
       sha256(concat_ws('||', transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
                        transaction_date, status, reference_id)) AS _record_hash
FROM txn_feed
