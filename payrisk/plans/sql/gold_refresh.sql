-- needs: silver
, base AS (
  SELECT t.transaction_date, t.merchant_id, m.merchant_name, m.category, m.country, t.channel, t.currency,
         count(*) AS transaction_count,
         count_if(t.transaction_type = 'pago') AS payment_count,
         count_if(t.transaction_type = 'reversa') AS reversal_count,
         count_if(t.transaction_type = 'retiro') AS withdrawal_count,
         count_if(t.status = 'aprobado') AS approved_count,
         count_if(t.status = 'rechazado') AS rejected_count,
         count_if(t.status = 'pendiente') AS pending_count,
         sum(t.amount) AS s
  FROM silver_txn t LEFT JOIN silver_mer m ON t.merchant_id = m.merchant_id
  GROUP BY ALL
), rated AS (
  SELECT *, CAST((CAST(s * 100 AS HUGEINT) * 2 + transaction_count) // (2 * transaction_count) AS DECIMAL(38,0)) / 100 AS avg_exact,
         (reversal_count * 20000 + transaction_count) // (2 * transaction_count) AS rr_u,
         (rejected_count * 20000 + transaction_count) // (2 * transaction_count) AS jr_u
  FROM base
), kpi AS (
  SELECT *, CASE WHEN avg_exact >= 1000 THEN 10000 WHEN avg_exact >= 500 THEN 5000 ELSE 0 END AS f_u
  FROM rated
), kpis AS (
  SELECT transaction_date, merchant_id, merchant_name, category, country, channel, currency,
         transaction_count, payment_count, reversal_count, withdrawal_count, approved_count, rejected_count, pending_count,
         CAST(s AS DECIMAL(29,2)) AS total_amount, CAST(avg_exact AS DECIMAL(19,2)) AS avg_amount,
         rr_u / 10000.0 AS reversal_rate, jr_u / 10000.0 AS rejected_rate, f_u / 10000.0 AS amount_risk_factor,
         ((5 * rr_u + 3 * jr_u + 2 * f_u + 5) // 10) / 10000.0 AS risk_score,
         CASE WHEN (5 * rr_u + 3 * jr_u + 2 * f_u + 5) // 10 >= 7000 THEN 'alto'
              WHEN (5 * rr_u + 3 * jr_u + 2 * f_u + 5) // 10 >= 4000 THEN 'medio' ELSE 'bajo' END AS calculated_risk_level,
         current_timestamp AS gold_processing_timestamp
  FROM kpi
), daily AS (
  SELECT t.transaction_date, m.country, m.category, t.channel, t.currency FROM silver_txn t LEFT JOIN silver_mer m ON t.merchant_id = m.merchant_id
  GROUP BY ALL
), users_sum AS (
  SELECT t.user_id, u.country, u.segment, t.channel FROM silver_txn t LEFT JOIN silver_usr u ON t.user_id = u.user_id
  GROUP BY ALL
), anomalies AS (
  SELECT * FROM kpis WHERE reversal_rate >= 0.30 OR risk_score >= 0.70 OR (avg_amount >= 1000 AND rejected_rate >= 0.20)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'merchant_risk_kpis' AS table_name, count(*) AS row_count FROM kpis
  UNION ALL SELECT 'daily_reversal_rate', count(*) FROM daily
  UNION ALL SELECT 'user_channel_summary', count(*) FROM users_sum
  UNION ALL SELECT 'merchant_anomaly_candidates', count(*) FROM anomalies)
