SELECT source_file, file_row,
       sha256(concat_ws('||', transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
                        transaction_date, status, reference_id)) AS _record_hash
FROM txn_feed
