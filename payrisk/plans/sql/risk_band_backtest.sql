-- needs: silver
, months AS (
  SELECT merchant_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n,
         count(*) FILTER (transaction_type = 'reversa') AS reversals, count(*) FILTER (status = 'rechazado') AS rejected,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents
  FROM silver_txn GROUP BY ALL
),
rates AS (
  SELECT *, (reversals * 20000 + n) // (2 * n) AS reversal_units, (rejected * 20000 + n) // (2 * n) AS rejected_units,
         (2 * cents + n) // (2 * n) AS mean_cents
  FROM months
),
bands AS (
  SELECT merchant_id, month,
         (5 * reversal_units + 3 * rejected_units
          + 2 * CASE WHEN mean_cents >= 100000 THEN 10000 WHEN mean_cents >= 50000 THEN 5000 ELSE 0 END + 5) // 10 AS score
  FROM rates
)
SELECT b.month, CASE WHEN score >= 7000 THEN 'alto' WHEN score >= 4000 THEN 'medio' ELSE 'bajo' END AS risk_level,
       count(*) AS merchants, count(m.n) AS active_next, CAST(coalesce(sum(m.n), 0) AS BIGINT) AS next_transaction_count,
       CAST(coalesce(sum(m.reversals), 0) AS BIGINT) AS next_reversal_count,
       CAST(coalesce(sum(m.rejected), 0) AS BIGINT) AS next_rejected_count,
       (sum(m.reversals) * 20000 + sum(m.n)) // (2 * sum(m.n)) / 10000 AS next_reversal_rate,
       (sum(m.rejected) * 20000 + sum(m.n)) // (2 * sum(m.n)) / 10000 AS next_rejected_rate
FROM bands b LEFT JOIN months m ON m.merchant_id = b.merchant_id AND m.month = b.month + INTERVAL 1 MONTH
GROUP BY ALL
