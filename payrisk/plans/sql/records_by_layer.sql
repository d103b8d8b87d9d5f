WITH ev AS (
  SELECT event_id, "timestamp", event_type, origin.flow_name AS dataset_name, origin.update_id AS update_id,
         CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT' THEN details END AS d
  FROM run_events
), evn AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(d, '$.flow_progress.metrics.num_output_rows'), '-?[0-9]+')
                 THEN CAST(json_extract_string(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END AS n_rows,
            json_extract_string(d, '$.flow_progress.status') AS flow_status,
            json_extract_string(d, '$.update_progress.state') AS update_state,
            json_extract(d, '$.flow_progress.data_quality.expectations') AS expectations
  FROM ev
)
SELECT CASE
         WHEN dataset_name LIKE '%bronze.transactions' OR dataset_name LIKE '%bronze.merchants' OR dataset_name LIKE '%bronze.users'
              OR dataset_name IN ('transactions', 'merchants', 'users') THEN 'Bronze'
         WHEN dataset_name LIKE '%silver_transactions' OR dataset_name LIKE '%silver_merchants' OR dataset_name LIKE '%silver_users'
              OR dataset_name LIKE '%quarantine%' THEN 'Silver'
         WHEN dataset_name LIKE '%gold_%' THEN 'Gold'
         ELSE 'Other' END AS layer,
       dataset_name, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, sum(n_rows) AS processed_records
FROM evn WHERE event_type = 'flow_progress'
GROUP BY ALL
