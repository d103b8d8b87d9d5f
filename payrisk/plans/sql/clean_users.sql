-- needs: silver
SELECT source_file, file_row, landed_at, user_id, full_name, document_id, email, phone, country, segment,
       registration_date
FROM clean_usr
