SELECT merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
       'merchants' AS _source_name, source_file AS _source_file, current_timestamp AS _ingestion_timestamp,
       sha256(concat_ws('||', merchant_id, merchant_name, category, country, affiliation_date, status, risk_level)) AS _record_hash
FROM merchant_feed
