-- needs: silver
SELECT transaction_id, source_file, file_row, landed_at, user_id, merchant_id, channel, transaction_type,
       amount, currency, transaction_date, status, reference_id
FROM dedup_txn
