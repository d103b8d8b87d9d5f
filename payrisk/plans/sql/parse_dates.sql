-- needs: silver
SELECT DISTINCT t.transaction_date AS date_text, c.transaction_date
FROM txn_feed t JOIN clean_txn c ON t.source_file = c.source_file AND t.file_row = c.file_row
WHERE t.transaction_date IS NOT NULL
