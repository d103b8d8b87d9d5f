-- needs: silver
, v AS (
  SELECT viewer, coalesce(list_contains(roles, 'ingenieria'), false) AS eng,
         coalesce(list_contains(roles, 'riesgo'), false) AS risk,
         coalesce(list_contains(roles, 'ingenieria') OR list_contains(roles, 'riesgo') OR list_contains(roles, 'auditoria'), false) AS legacy
  FROM viewer_roles
)
, c AS (
  SELECT count(*) AS all_rows, count_if(coalesce(country IN ('PE', 'CO', 'MX', 'CL', 'AR'), false)) AS listed FROM silver_usr
)
SELECT v.viewer, CAST(CASE WHEN v.legacy THEN c.all_rows ELSE 0 END AS BIGINT) AS legacy_visible,
       CAST(CASE WHEN v.eng THEN c.all_rows WHEN v.risk THEN c.listed ELSE 0 END AS BIGINT) AS current_visible
FROM v, c
