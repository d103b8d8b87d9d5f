-- needs: silver
, days AS (
  SELECT merchant_id, transaction_date, count(*) AS n, count(*) FILTER (transaction_type = 'reversa') AS reversals,
         count(*) FILTER (status = 'rechazado') AS rejected
  FROM silver_txn GROUP BY ALL
),
based AS (
  SELECT d.merchant_id, d.transaction_date, d.n, d.reversals, d.rejected, coalesce(sum(b.n), 0) AS b_n,
         coalesce(sum(b.reversals), 0) AS b_reversals, coalesce(sum(b.rejected), 0) AS b_rejected
  FROM days d LEFT JOIN days b ON b.merchant_id = d.merchant_id AND d.transaction_date - b.transaction_date BETWEEN 1 AND 90
  GROUP BY ALL
),
cases AS (
  SELECT merchant_id, transaction_date, 'reversal' AS kind, n, n + b_n AS total, reversals AS found, reversals + b_reversals AS marked FROM based
  UNION ALL
  SELECT merchant_id, transaction_date, 'rejected', n, n + b_n, rejected, rejected + b_rejected FROM based
),
-- ln of the number of ways to draw n rows with exactly x marked ones, over all ways to draw n rows
terms AS (
  SELECT *, unnest(range(greatest(found, n + marked - total)::BIGINT, least(n, marked)::BIGINT + 1)) AS x FROM cases
),
chances AS (
  SELECT merchant_id, transaction_date, kind,
         CASE WHEN found = 0 OR total = n THEN 1.0 ELSE least(1.0, sum(exp(
           lgamma(marked + 1) - lgamma(x + 1) - lgamma(marked - x + 1)
           + lgamma(total - marked + 1) - lgamma(n - x + 1) - lgamma(total - marked - n + x + 1)
           - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1)))) END AS chance
  FROM terms GROUP BY merchant_id, transaction_date, kind, found, total, n
)
SELECT b.merchant_id, b.transaction_date, b.n AS transaction_count, b.reversals AS reversal_count, b.rejected AS rejected_count,
       b.b_n AS baseline_count, r.chance AS reversal_chance, j.chance AS rejected_chance,
       least(r.chance, j.chance) <= 0.001 * (1 + 1e-9) AS surge
FROM based b
JOIN chances r ON r.merchant_id = b.merchant_id AND r.transaction_date = b.transaction_date AND r.kind = 'reversal'
JOIN chances j ON j.merchant_id = b.merchant_id AND j.transaction_date = b.transaction_date AND j.kind = 'rejected'
