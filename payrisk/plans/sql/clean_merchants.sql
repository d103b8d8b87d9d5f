-- needs: silver
SELECT source_file, file_row, landed_at, merchant_id, merchant_name, category, country, affiliation_date,
       status, risk_level
FROM clean_mer
