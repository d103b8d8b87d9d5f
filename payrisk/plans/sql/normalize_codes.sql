WITH raw AS (
  SELECT DISTINCT 'channel' AS field, channel AS raw_value FROM txn_feed WHERE channel IS NOT NULL
  UNION SELECT DISTINCT 'transaction_type', transaction_type FROM txn_feed WHERE transaction_type IS NOT NULL
  UNION SELECT DISTINCT 'status', status FROM txn_feed WHERE status IS NOT NULL
  UNION SELECT DISTINCT 'currency', currency FROM txn_feed WHERE currency IS NOT NULL
), norm AS (
  SELECT field, raw_value,
         CASE WHEN field = 'currency' THEN nullif(upper(trim(raw_value, ' ')), '')
              ELSE nullif(lower(trim(raw_value, ' ')), '') END AS normalized
  FROM raw
)
SELECT field, raw_value, normalized,
       coalesce(CASE field
         WHEN 'channel' THEN normalized IN ('web', 'app', 'pos')
         WHEN 'transaction_type' THEN normalized IN ('pago', 'reversa', 'retiro')
         WHEN 'status' THEN normalized IN ('aprobado', 'rechazado', 'pendiente')
         WHEN 'currency' THEN normalized IN ('PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS') END, false) AS is_listed
FROM norm
