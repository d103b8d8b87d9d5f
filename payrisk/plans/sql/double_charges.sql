-- needs: silver
, payments AS (
  SELECT p.*, EXISTS (SELECT 1 FROM silver_txn r WHERE r.transaction_type = 'reversa' AND r.status = 'aprobado'
                      AND r.currency = p.currency AND r.reference_id = p.transaction_id) AS reversed
  FROM silver_txn p WHERE transaction_type = 'pago' AND status = 'aprobado'
),
marked AS (
  SELECT *, coalesce(transaction_date - lag(transaction_date) OVER w > 1, true) AS starts
  FROM payments WINDOW w AS (PARTITION BY user_id, merchant_id, currency, amount ORDER BY transaction_date, transaction_id)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id, merchant_id, currency, amount
                                           ORDER BY transaction_date, transaction_id) AS run
  FROM marked
)
SELECT user_id, merchant_id, currency, amount, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS payment_count, list(transaction_id ORDER BY transaction_id) AS transaction_ids,
       count(*) FILTER (reversed) AS reversed_count,
       amount * greatest(count(*) - 1 - count(*) FILTER (reversed), 0)::INTEGER AS open_amount
FROM numbered GROUP BY user_id, merchant_id, currency, amount, run HAVING count(*) > 1
