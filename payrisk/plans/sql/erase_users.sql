-- needs: silver
, erased AS (SELECT user_id FROM silver_usr WHERE registration_date < DATE '2013-01-01'),
documents AS (SELECT document_id FROM clean_usr WHERE user_id IN (SELECT user_id FROM erased) AND document_id IS NOT NULL),
stored AS (
  SELECT 'bronze_users' AS table_name, user_id, document_id FROM clean_usr
  UNION ALL SELECT 'silver_users', user_id, document_id FROM silver_usr
  UNION ALL SELECT 'dim_user', user_id, document_id FROM silver_usr
  UNION ALL SELECT 'quarantine_users', user_id, document_id FROM usr_checked WHERE rejection_reason IS NOT NULL
)
SELECT table_name, count(*) AS total_rows,
       count(*) FILTER (coalesce(user_id IN (SELECT user_id FROM erased), false)
                        OR coalesce(document_id IN (SELECT document_id FROM documents), false)) AS masked_rows
FROM stored GROUP BY table_name
