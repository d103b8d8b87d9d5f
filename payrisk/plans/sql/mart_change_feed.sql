-- needs: silver
, months AS (
  SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month FROM (SELECT landed_at FROM txn_feed UNION ALL SELECT landed_at FROM merchant_feed)
),
in_order AS (SELECT month, lead(month) OVER (ORDER BY month) AS next_month FROM months),
-- the whole mart after every month, each computed anew
mart AS (
  SELECT o.month, o.next_month, t.transaction_date, m.country, m.category, t.channel, t.currency, count(*) AS transaction_count,
         count_if(t.transaction_type = 'reversa') AS reversal_count, count_if(t.status = 'rechazado') AS rejected_count, sum(t.amount) AS s
  FROM in_order o
  JOIN silver_txn_landed t ON date_trunc('month', t.landed_at) <= o.month
  LEFT JOIN (SELECT * FROM dedup_mer WHERE rejection_reason IS NULL) m
    ON m.merchant_id = t.merchant_id AND date_trunc('month', m.landed_at) <= o.month
  GROUP BY ALL
),
changes AS (
  SELECT coalesce(n.month, o.next_month) AS update_month,
         CASE WHEN o.month IS NULL THEN 'insert' WHEN n.month IS NULL THEN 'delete' ELSE 'update' END AS change_type,
         unnest(CASE WHEN n.month IS NULL THEN o ELSE n END)
  FROM mart n
  FULL JOIN (SELECT * FROM mart WHERE next_month IS NOT NULL) o
    ON o.next_month = n.month AND o.transaction_date = n.transaction_date AND o.channel = n.channel AND o.currency = n.currency
   AND coalesce(o.country, '') = coalesce(n.country, '') AND coalesce(o.category, '') = coalesce(n.category, '')
  WHERE o.month IS NULL OR n.month IS NULL
     OR (o.transaction_count, o.reversal_count, o.rejected_count, o.s) <> (n.transaction_count, n.reversal_count, n.rejected_count, n.s)
)
SELECT update_month, change_type, transaction_date, country, category, channel, currency, transaction_count, reversal_count, rejected_count,
       CAST(s AS DECIMAL(29,2)) AS total_amount,
       CAST(CAST((CAST(s * 100 AS HUGEINT) * 2 + transaction_count) // (2 * transaction_count) AS DECIMAL(38,0)) / 100 AS DECIMAL(19,2)) AS avg_amount,
       ((reversal_count * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 AS reversal_rate,
       ((rejected_count * 20000 + transaction_count) // (2 * transaction_count)) / 10000.0 AS rejected_rate
FROM changes
