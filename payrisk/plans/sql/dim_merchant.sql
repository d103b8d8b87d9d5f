-- needs: silver
SELECT merchant_id, merchant_name, category, country, affiliation_date, status AS merchant_status, risk_level,
       current_timestamp AS mv_created_at
FROM silver_mer WHERE merchant_id IS NOT NULL
