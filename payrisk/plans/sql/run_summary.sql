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
SELECT update_id, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       arg_max(update_state, ("timestamp", event_id)) FILTER (WHERE event_type = 'update_progress' AND d IS NOT NULL) AS final_state,
       count_if(event_type = 'flow_progress' AND d IS NOT NULL AND flow_status = 'COMPLETED') AS flows_completed,
       count_if(event_type = 'flow_progress' AND d IS NOT NULL AND flow_status = 'FAILED') AS flows_failed,
       sum(n_rows) FILTER (WHERE event_type = 'flow_progress' AND flow_status = 'COMPLETED') AS output_rows
FROM evn GROUP BY update_id
