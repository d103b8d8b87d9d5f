-- needs: silver
SELECT DISTINCT t.amount AS amount_text, c.amount
FROM txn_feed t JOIN clean_txn c ON t.source_file = c.source_file AND t.file_row = c.file_row
WHERE t.amount IS NOT NULL
