-- needs: silver
SELECT user_id, '***MASKED***' AS full_name, '***MASKED***' AS document_id, '***MASKED***' AS email,
       '***MASKED***' AS phone
FROM silver_usr
