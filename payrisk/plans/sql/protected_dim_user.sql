-- needs: silver
, pref AS (
  SELECT user_id, channel AS preferred_channel, n AS channel_transactions FROM (
    SELECT user_id, channel, n, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, channel) AS rk
    FROM (SELECT user_id, channel, count(*) AS n FROM silver_txn
          WHERE user_id IS NOT NULL AND channel IS NOT NULL GROUP BY ALL)) WHERE rk = 1
)
, dim_user AS (
  SELECT u.user_id, u.full_name, u.document_id, u.email, u.phone, u.country, u.segment, u.registration_date,
         coalesce(p.preferred_channel, 'sin_canal') AS preferred_channel, current_timestamp AS mv_created_at
  FROM silver_usr u LEFT JOIN pref p ON u.user_id = p.user_id WHERE u.user_id IS NOT NULL
)
, v AS (
  SELECT viewer, coalesce(list_contains(roles, 'ingenieria'), false) AS eng,
         coalesce(list_contains(roles, 'riesgo'), false) AS risk,
         coalesce(list_contains(roles, 'ingenieria') OR list_contains(roles, 'riesgo') OR list_contains(roles, 'auditoria'), false) AS legacy
  FROM viewer_roles
)
SELECT v.viewer, u.user_id,
       CASE WHEN v.eng THEN u.full_name ELSE '***MASKED***' END AS full_name,
       CASE WHEN v.eng THEN u.document_id ELSE '***MASKED***' END AS document_id,
       CASE WHEN v.eng THEN u.email ELSE '***MASKED***' END AS email,
       CASE WHEN v.eng THEN u.phone ELSE '***MASKED***' END AS phone,
       u.country, u.segment, u.registration_date, u.preferred_channel
FROM v JOIN dim_user u ON v.eng OR (v.risk AND coalesce(u.country IN ('PE', 'CO', 'MX', 'CL', 'AR'), false))
