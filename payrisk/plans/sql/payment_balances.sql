-- needs: silver
, approved AS MATERIALIZED (SELECT * FROM silver_txn WHERE status = 'aprobado'),
undone AS (
  SELECT * FROM (
    WITH RECURSIVE levels(origin, transaction_id, currency, amount, level) AS (
      SELECT transaction_id, transaction_id, currency, amount, 0 FROM approved WHERE transaction_type <> 'reversa'
      UNION ALL
      SELECT l.origin, r.transaction_id, r.currency, r.amount, l.level + 1
      FROM levels l JOIN approved r ON r.transaction_type = 'reversa' AND r.reference_id = l.transaction_id
                                   AND r.currency = l.currency)
    SELECT * FROM levels WHERE level > 0)
)
SELECT a.transaction_id, a.user_id, a.merchant_id, a.currency, a.amount, u.reversal_count,
       CAST(a.amount + u.change AS DECIMAL(28,2)) AS net_amount, a.amount + u.change < 0 AS over_reversed
FROM approved a
JOIN (SELECT origin, count(*) AS reversal_count, sum(CASE WHEN level % 2 = 1 THEN -amount ELSE amount END) AS change
      FROM undone GROUP BY origin) u ON u.origin = a.transaction_id
