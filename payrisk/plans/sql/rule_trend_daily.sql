-- needs: silver
, outcomes AS (
  SELECT 'silver_transactions' AS dataset, landed_at, replace(rule, 'r_reversal', 'r_reversal_reference') AS rule, passed
  FROM (UNPIVOT (SELECT landed_at, COLUMNS('^r_.*') FROM dedup_txn) ON COLUMNS('^r_.*') INTO NAME rule VALUE passed)
  UNION ALL
  SELECT 'silver_merchants', landed_at, replace(rule, 'r_status', 'r_merchant_status'), passed
  FROM (UNPIVOT (SELECT landed_at, COLUMNS('^r_.*') FROM dedup_mer) ON COLUMNS('^r_.*') INTO NAME rule VALUE passed)
  UNION ALL
  SELECT 'silver_users', landed_at, rule, passed
  FROM (UNPIVOT (SELECT landed_at, COLUMNS('^r_.*') FROM dedup_usr) ON COLUMNS('^r_.*') INTO NAME rule VALUE passed)
)
SELECT CAST(landed_at AS DATE) AS run_date, dataset, 'valid_' || rule[3:] AS rule,
       count(*) FILTER (passed) AS passed_records, count(*) FILTER (NOT passed) AS failed_records,
       floor((count(*) FILTER (NOT passed) * 20000 + count(*)) / (2 * count(*))) / 10000 AS failed_rate
FROM outcomes GROUP BY ALL
