-- needs: silver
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
       u.country, u.segment, u.registration_date
FROM v JOIN silver_usr u ON v.eng OR (v.risk AND coalesce(u.country IN ('PE', 'CO', 'MX', 'CL', 'AR'), false))
