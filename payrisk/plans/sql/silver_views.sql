-- Shared CTEs: cleaned feeds, first arrival per key, rule outcomes, silver tables.
WITH
clean_txn AS (
  SELECT source_file, file_row, landed_at,
    nullif(trim(transaction_id, ' '), '') AS transaction_id,
    nullif(trim(user_id, ' '), '') AS user_id,
    nullif(trim(merchant_id, ' '), '') AS merchant_id,
    nullif(lower(trim(channel, ' ')), '') AS channel,
    nullif(lower(trim(transaction_type, ' ')), '') AS transaction_type,
    CASE WHEN regexp_full_match(regexp_replace(amount, '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(regexp_replace(amount, '[^0-9.\-]', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(18,2))
    END AS amount,
    nullif(upper(trim(currency, ' ')), '') AS currency,
    CASE
      WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL
        THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(transaction_date, '%d/%m/%Y') IS NOT NULL
        THEN CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(transaction_date, '[0-9]{8}')
        THEN CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE)
    END AS transaction_date,
    nullif(lower(trim(status, ' ')), '') AS status,
    nullif(trim(reference_id, ' '), '') AS reference_id,
    'transactions' AS _source_name,
    source_file AS _source_file,
    sha256(concat_ws('||', transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
                     transaction_date, status, reference_id)) AS _record_hash
  FROM txn_feed
),
clean_mer AS (
  SELECT source_file, file_row, landed_at,
    nullif(trim(merchant_id, ' '), '') AS merchant_id,
    nullif(trim(merchant_name, ' '), '') AS merchant_name,
    nullif(lower(trim(category, ' ')), '') AS category,
    nullif(upper(trim(country, ' ')), '') AS country,
    CASE
      WHEN regexp_full_match(affiliation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(affiliation_date, '%Y-%m-%d') IS NOT NULL
        THEN CAST(try_strptime(affiliation_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(affiliation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(affiliation_date, '%d/%m/%Y') IS NOT NULL
        THEN CAST(try_strptime(affiliation_date, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(affiliation_date, '[0-9]{8}')
        THEN CAST(try_strptime(affiliation_date, '%Y%m%d') AS DATE)
    END AS affiliation_date,
    nullif(lower(trim(status, ' ')), '') AS status,
    nullif(lower(trim(risk_level, ' ')), '') AS risk_level,
    'merchants' AS _source_name,
    source_file AS _source_file,
    sha256(concat_ws('||', merchant_id, merchant_name, category, country, affiliation_date, status, risk_level)) AS _record_hash
  FROM merchant_feed
),
clean_usr AS (
  SELECT source_file, file_row, landed_at,
    nullif(trim(user_id, ' '), '') AS user_id,
    nullif(trim(full_name, ' '), '') AS full_name,
    nullif(trim(document_id, ' '), '') AS document_id,
    nullif(lower(trim(email, ' ')), '') AS email,
    nullif(trim(phone, ' '), '') AS phone,
    nullif(upper(trim(country, ' ')), '') AS country,
    nullif(lower(trim(segment, ' ')), '') AS segment,
    CASE
      WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL
        THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(registration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(registration_date, '%d/%m/%Y') IS NOT NULL
        THEN CAST(try_strptime(registration_date, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(registration_date, '[0-9]{8}')
        THEN CAST(try_strptime(registration_date, '%Y%m%d') AS DATE)
    END AS registration_date,
    'users' AS _source_name,
    source_file AS _source_file,
    sha256(concat_ws('||', user_id, full_name, document_id, email, phone, country, segment, registration_date)) AS _record_hash
  FROM user_feed
),
txn_checked AS (
  SELECT *,
    coalesce(regexp_full_match(transaction_id, 'TXN-[0-9]{8}-[0-9]{5}'), false) AS r_transaction_id,
    coalesce(regexp_full_match(user_id, 'USR-[0-9]{6}'), false) AS r_user_id,
    coalesce(regexp_full_match(merchant_id, 'MCH-[0-9]{5}'), false) AS r_merchant_id,
    coalesce(channel IN ('web', 'app', 'pos'), false) AS r_channel,
    coalesce(transaction_type IN ('pago', 'reversa', 'retiro'), false) AS r_transaction_type,
    coalesce(amount > 0, false) AS r_amount,
    coalesce(currency IN ('PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS'), false) AS r_currency,
    transaction_date IS NOT NULL AS r_transaction_date,
    coalesce(status IN ('aprobado', 'rechazado', 'pendiente'), false) AS r_status,
    CASE WHEN transaction_type = 'reversa' THEN reference_id IS NOT NULL ELSE true END AS r_reversal,
    CASE
      WHEN transaction_id IS NULL THEN 'transaction_id_null'
      WHEN NOT regexp_full_match(transaction_id, 'TXN-[0-9]{8}-[0-9]{5}') THEN 'invalid_transaction_id'
      WHEN user_id IS NULL THEN 'user_id_null'
      WHEN NOT regexp_full_match(user_id, 'USR-[0-9]{6}') THEN 'invalid_user_id'
      WHEN merchant_id IS NULL THEN 'merchant_id_null'
      WHEN NOT regexp_full_match(merchant_id, 'MCH-[0-9]{5}') THEN 'invalid_merchant_id'
      WHEN channel IS NULL THEN 'channel_null'
      WHEN channel NOT IN ('web', 'app', 'pos') THEN 'invalid_channel'
      WHEN transaction_type IS NULL THEN 'transaction_type_null'
      WHEN transaction_type NOT IN ('pago', 'reversa', 'retiro') THEN 'invalid_transaction_type'
      WHEN amount IS NULL THEN 'amount_null_or_invalid'
      WHEN amount <= 0 THEN 'amount_not_positive'
      WHEN currency IS NULL THEN 'currency_null'
      WHEN currency NOT IN ('PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS') THEN 'invalid_currency'
      WHEN transaction_date IS NULL THEN 'invalid_transaction_date'
      WHEN status IS NULL THEN 'status_null'
      WHEN status NOT IN ('aprobado', 'rechazado', 'pendiente') THEN 'invalid_status'
      WHEN transaction_type = 'reversa' AND reference_id IS NULL THEN 'reversal_without_reference_id'
    END AS rejection_reason
  FROM clean_txn
),
mer_checked AS (
  SELECT *,
    coalesce(regexp_full_match(merchant_id, 'MCH-[0-9]{5}'), false) AS r_merchant_id,
    merchant_name IS NOT NULL AS r_merchant_name,
    coalesce(category IN ('retail', 'restaurante', 'farmacia', 'supermercado', 'tecnologia', 'transporte',
                          'educacion', 'salud', 'entretenimiento', 'moda'), false) AS r_category,
    coalesce(country IN ('PE', 'CO', 'MX', 'CL', 'AR'), false) AS r_country,
    affiliation_date IS NOT NULL AS r_affiliation_date,
    coalesce(status IN ('activo', 'inactivo', 'suspendido'), false) AS r_status,
    (risk_level IS NULL OR risk_level IN ('bajo', 'medio', 'alto')) AS r_risk_level,
    CASE
      WHEN merchant_id IS NULL THEN 'merchant_id_null'
      WHEN NOT regexp_full_match(merchant_id, 'MCH-[0-9]{5}') THEN 'invalid_merchant_id'
      WHEN merchant_name IS NULL THEN 'merchant_name_null'
      WHEN category IS NULL THEN 'category_null'
      WHEN category NOT IN ('retail', 'restaurante', 'farmacia', 'supermercado', 'tecnologia', 'transporte',
                            'educacion', 'salud', 'entretenimiento', 'moda') THEN 'invalid_category'
      WHEN country IS NULL THEN 'country_null'
      WHEN country NOT IN ('PE', 'CO', 'MX', 'CL', 'AR') THEN 'invalid_country'
      WHEN affiliation_date IS NULL THEN 'invalid_affiliation_date'
      WHEN status IS NULL THEN 'status_null'
      WHEN status NOT IN ('activo', 'inactivo', 'suspendido') THEN 'invalid_status'
      WHEN risk_level IS NOT NULL AND risk_level NOT IN ('bajo', 'medio', 'alto') THEN 'invalid_risk_level'
    END AS rejection_reason
  FROM clean_mer
),
usr_checked AS (
  SELECT *,
    coalesce(regexp_full_match(user_id, 'USR-[0-9]{6}'), false) AS r_user_id,
    full_name IS NOT NULL AS r_full_name,
    document_id IS NOT NULL AS r_document_id,
    coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS r_email,
    coalesce(regexp_full_match(phone, '\+[0-9]{8,15}'), false) AS r_phone,
    coalesce(country IN ('PE', 'CO', 'MX', 'CL', 'AR'), false) AS r_country,
    (segment IS NULL OR segment IN ('premium', 'estandar', 'nuevo')) AS r_segment,
    registration_date IS NOT NULL AS r_registration_date,
    CASE
      WHEN user_id IS NULL THEN 'user_id_null'
      WHEN NOT regexp_full_match(user_id, 'USR-[0-9]{6}') THEN 'invalid_user_id'
      WHEN full_name IS NULL THEN 'full_name_null'
      WHEN document_id IS NULL THEN 'document_id_null'
      WHEN email IS NULL THEN 'email_null'
      WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'invalid_email'
      WHEN phone IS NULL THEN 'phone_null'
      WHEN NOT regexp_full_match(phone, '\+[0-9]{8,15}') THEN 'invalid_phone'
      WHEN country IS NULL THEN 'country_null'
      WHEN country NOT IN ('PE', 'CO', 'MX', 'CL', 'AR') THEN 'invalid_country'
      WHEN segment IS NOT NULL AND segment NOT IN ('premium', 'estandar', 'nuevo') THEN 'invalid_segment'
      WHEN registration_date IS NULL THEN 'invalid_registration_date'
    END AS rejection_reason
  FROM clean_usr
),
dedup_txn AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, file_row) AS rn
    FROM txn_checked) WHERE rn = 1
),
dedup_mer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY landed_at, source_file, file_row) AS rn
    FROM mer_checked) WHERE rn = 1
),
dedup_usr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY landed_at, source_file, file_row) AS rn
    FROM usr_checked) WHERE rn = 1
),
silver_txn_landed AS (
  SELECT * FROM dedup_txn WHERE rejection_reason IS NULL
),
silver_txn AS (
  SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date,
         status, reference_id, _source_name, _source_file, current_timestamp AS _ingestion_timestamp, _record_hash
  FROM silver_txn_landed
),
silver_mer AS (
  SELECT merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
         _source_name, _source_file, current_timestamp AS _ingestion_timestamp, _record_hash
  FROM dedup_mer WHERE rejection_reason IS NULL
),
silver_usr AS (
  SELECT user_id, full_name, document_id, email, phone, country, segment, registration_date,
         _source_name, _source_file, current_timestamp AS _ingestion_timestamp, _record_hash
  FROM dedup_usr WHERE rejection_reason IS NULL
)
