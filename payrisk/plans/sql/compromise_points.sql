-- needs: silver
, exposures AS (
  SELECT user_id, merchant_id, min(transaction_date) AS day FROM silver_txn WHERE status = 'aprobado' GROUP BY ALL
),
rejections AS (SELECT DISTINCT user_id, merchant_id, transaction_date AS day FROM silver_txn WHERE status = 'rechazado'),
hits AS (
  SELECT e.user_id, e.merchant_id, coalesce(bool_or(r.day < e.day), false) AS before, coalesce(bool_or(r.day > e.day), false) AS after
  FROM exposures e LEFT JOIN rejections r
    ON r.user_id = e.user_id AND r.merchant_id <> e.merchant_id AND abs(r.day - e.day) BETWEEN 1 AND 30
  GROUP BY ALL
),
counts AS (
  SELECT merchant_id, count(*) AS exposed_users, count(*) FILTER (before) AS hit_before, count(*) FILTER (after) AS hit_after
  FROM hits GROUP BY ALL
)
SELECT *, sign(hit_after - hit_before) * ((abs(hit_after - hit_before) * 20000 + exposed_users) // (2 * exposed_users)) / 10000 AS excess_rate
FROM counts
