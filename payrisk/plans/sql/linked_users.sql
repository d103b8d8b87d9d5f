-- needs: silver
, given AS (
  SELECT DISTINCT user_id, kind, value FROM (
    SELECT user_id, 'document' AS kind, document_id AS value FROM usr_checked WHERE rejection_reason IS NULL
    UNION ALL SELECT user_id, 'email', email FROM usr_checked WHERE rejection_reason IS NULL
    UNION ALL SELECT user_id, 'phone', phone FROM usr_checked WHERE rejection_reason IS NULL)
),
pairs AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b
  FROM given a JOIN given b ON a.kind = b.kind AND a.value = b.value AND a.user_id <> b.user_id
),
reached AS (
  SELECT a AS user_id, r.b AS other FROM (
    WITH RECURSIVE walk(a, b) AS (SELECT a, b FROM pairs UNION SELECT w.a, p.b FROM walk w JOIN pairs p ON w.b = p.a)
    SELECT a, b FROM walk) r
),
members AS (
  SELECT user_id, least(user_id, min(other)) AS group_id FROM reached GROUP BY user_id
)
SELECT m.group_id, count(DISTINCT m.user_id) AS user_count, list(DISTINCT m.user_id ORDER BY m.user_id) AS user_ids,
       count(t.transaction_id) AS transaction_count,
       count(*) FILTER (t.transaction_type = 'reversa') AS reversal_count,
       count(*) FILTER (t.status = 'rechazado') AS rejected_count
FROM members m LEFT JOIN silver_txn t ON t.user_id = m.user_id
GROUP BY m.group_id
