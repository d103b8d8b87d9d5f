-- needs: silver
SELECT d.user_id, d.transaction_date,
       count(*) FILTER (t.transaction_date = d.transaction_date) AS count_1d,
       count(*) FILTER (t.transaction_date > d.transaction_date - 7) AS count_7d,
       count(*) FILTER (t.transaction_date > d.transaction_date - 30) AS count_30d,
       CAST(sum(t.amount) FILTER (t.transaction_date = d.transaction_date) AS DECIMAL(28,2)) AS amount_1d,
       CAST(sum(t.amount) FILTER (t.transaction_date > d.transaction_date - 7) AS DECIMAL(28,2)) AS amount_7d,
       CAST(sum(t.amount) FILTER (t.transaction_date > d.transaction_date - 30) AS DECIMAL(28,2)) AS amount_30d,
       count(DISTINCT t.merchant_id) FILTER (t.transaction_date > d.transaction_date - 30) AS merchants_30d,
       count(DISTINCT t.merchant_id)
         - count(DISTINCT t.merchant_id) FILTER (t.transaction_date < d.transaction_date) AS new_merchants
FROM (SELECT DISTINCT user_id, transaction_date FROM silver_txn) d
JOIN silver_txn t ON t.user_id = d.user_id AND t.transaction_date <= d.transaction_date
GROUP BY d.user_id, d.transaction_date
