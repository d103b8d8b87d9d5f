SELECT user_id, full_name, document_id, email, phone, country, segment, registration_date,
       'users' AS _source_name, source_file AS _source_file, current_timestamp AS _ingestion_timestamp,
       sha256(concat_ws('||', user_id, full_name, document_id, email, phone, country, segment, registration_date)) AS _record_hash
FROM user_feed
