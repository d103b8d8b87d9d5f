-- needs: silver
SELECT source_file, file_row, landed_at, transaction_id, user_id, merchant_id, channel, transaction_type,
       amount, currency, transaction_date, status, reference_id
FROM clean_txn
