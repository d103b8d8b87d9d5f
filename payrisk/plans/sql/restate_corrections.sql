-- needs: silver
, latest AS (
  SELECT * FROM txn_checked WHERE rejection_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, source_file DESC, file_row DESC) = 1
),
published AS (
  SELECT transaction_date, currency, count(*) AS n, sum(amount) AS amount,
         count(*) FILTER (transaction_type = 'reversa') AS reversals, count(*) FILTER (status = 'rechazado') AS rejected
  FROM silver_txn GROUP BY ALL
),
restated AS (
  SELECT transaction_date, currency, count(*) AS n, sum(amount) AS amount,
         count(*) FILTER (transaction_type = 'reversa') AS reversals, count(*) FILTER (status = 'rechazado') AS rejected
  FROM latest GROUP BY ALL
)
SELECT transaction_date, currency,
       coalesce(p.n, 0) AS published_count, coalesce(r.n, 0) AS restated_count,
       CAST(coalesce(p.amount, 0) AS DECIMAL(28,2)) AS published_amount, CAST(coalesce(r.amount, 0) AS DECIMAL(28,2)) AS restated_amount,
       coalesce(p.reversals, 0) AS published_reversals, coalesce(r.reversals, 0) AS restated_reversals,
       coalesce(p.rejected, 0) AS published_rejected, coalesce(r.rejected, 0) AS restated_rejected
FROM published p FULL JOIN restated r USING (transaction_date, currency)
WHERE (p.n, p.amount, p.reversals, p.rejected) IS DISTINCT FROM (r.n, r.amount, r.reversals, r.rejected)
