-- needs: silver
, fbase AS (
  SELECT transaction_date AS date_id, merchant_id, user_id, channel, currency, count(*) AS transaction_count,
         count_if(transaction_type = 'pago') AS payment_count, count_if(transaction_type = 'reversa') AS reversal_count,
         count_if(transaction_type = 'retiro') AS withdrawal_count, count_if(status = 'aprobado') AS approved_count,
         count_if(status = 'rechazado') AS rejected_count, count_if(status = 'pendiente') AS pending_count,
         sum(amount) AS s
  FROM silver_txn GROUP BY ALL
), fact AS (
  SELECT date_id, merchant_id, user_id, channel, currency, transaction_count, payment_count, reversal_count,
         withdrawal_count, approved_count, rejected_count, pending_count, CAST(s AS DECIMAL(29,2)) AS total_amount,
         CAST(CAST((CAST(s * 100 AS HUGEINT) * 2 + transaction_count) // (2 * transaction_count) AS DECIMAL(38,0)) / 100 AS DECIMAL(19,2)) AS avg_amount,
         ((reversal_count * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 AS reversal_rate,
         ((rejected_count * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 AS rejected_rate,
         ((2 * (CAST(reversal_count AS HUGEINT) * 5000 + rejected_count * 3000
                + (CASE WHEN s >= 1000 * transaction_count THEN 2000 WHEN s >= 500 * transaction_count THEN 1000 ELSE 0 END) * transaction_count)
           + transaction_count) // (2 * transaction_count)) / 10000.0 AS risk_score,
         current_timestamp AS mv_created_at
  FROM fbase
), dim_m AS (
  SELECT merchant_id, merchant_name, category, country FROM silver_mer WHERE merchant_id IS NOT NULL
)
, r AS (
  SELECT f.merchant_id, d.merchant_name, d.category, d.country, f.channel,
         sum(transaction_count) AS transaction_count, sum(payment_count) AS payment_count,
         sum(reversal_count) AS reversal_count, sum(withdrawal_count) AS withdrawal_count,
         sum(approved_count) AS approved_count, sum(rejected_count) AS rejected_count,
         sum(total_amount) AS total, CAST(sum(avg_amount) * 100 AS HUGEINT) AS avg_cents, count(*) AS nrows,
         sum(CAST(round(risk_score * 10000) AS BIGINT)) AS score_u
  FROM fact f LEFT JOIN dim_m d ON f.merchant_id = d.merchant_id
  GROUP BY ALL
)
SELECT merchant_id, merchant_name, category, country, channel,
       CAST(transaction_count AS BIGINT) AS transaction_count, CAST(payment_count AS BIGINT) AS payment_count,
       CAST(reversal_count AS BIGINT) AS reversal_count, CAST(withdrawal_count AS BIGINT) AS withdrawal_count,
       CAST(approved_count AS BIGINT) AS approved_count, CAST(rejected_count AS BIGINT) AS rejected_count,
       CAST(total AS DECIMAL(38,2)) AS total_amount,
       CAST(CAST((avg_cents * 2 + nrows) // (2 * nrows) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_amount,
       ((reversal_count * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 AS reversal_rate,
       ((rejected_count * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 AS rejected_rate,
       ((score_u * 2 + nrows) // (2 * nrows)) / 10000.0 AS avg_risk_score,
       CASE WHEN score_u >= 7000 * nrows THEN 'alto' WHEN score_u >= 4000 * nrows THEN 'medio' ELSE 'bajo' END AS calculated_risk_level,
       current_timestamp AS mv_created_at
FROM r
