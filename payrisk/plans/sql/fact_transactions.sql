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
SELECT * FROM fact
