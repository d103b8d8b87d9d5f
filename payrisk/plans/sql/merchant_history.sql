-- needs: silver
, daily AS (
  SELECT merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
         CAST(landed_at AS DATE) AS valid_from
  FROM mer_checked WHERE rejection_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY merchant_id, CAST(landed_at AS DATE)
                             ORDER BY landed_at DESC, source_file DESC, file_row DESC) = 1
),
changes AS (
  SELECT * FROM daily
  QUALIFY row(merchant_name, category, country, affiliation_date, status, risk_level) IS DISTINCT FROM
          lag(row(merchant_name, category, country, affiliation_date, status, risk_level))
            OVER (PARTITION BY merchant_id ORDER BY valid_from)
),
periods AS (
  SELECT *, CAST(lead(valid_from) OVER (PARTITION BY merchant_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM changes
)
SELECT p.merchant_id, p.merchant_name, p.category, p.country, p.affiliation_date, p.status, p.risk_level,
       p.valid_from, p.valid_to, count(t.transaction_id) AS transaction_count,
       count(*) FILTER (t.transaction_type = 'reversa') AS reversal_count,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM periods p LEFT JOIN silver_txn t
  ON t.merchant_id = p.merchant_id AND t.transaction_date >= p.valid_from
 AND (p.valid_to IS NULL OR t.transaction_date <= p.valid_to)
GROUP BY ALL
