WITH m AS (
  SELECT manifest_id, CASE WHEN json_valid(body) THEN body END AS j FROM feed_manifests
), e AS (
  SELECT manifest_id, unnest(CAST(json_extract(j, '$[*]') AS JSON[])) AS e FROM m WHERE json_type(j) = 'ARRAY'
), act AS (
  SELECT manifest_id, e,
         CASE WHEN json_type(e, '$.source_name') = 'VARCHAR' THEN json_extract_string(e, '$.source_name') END AS sn,
         CASE WHEN json_type(e, '$.source_path') = 'VARCHAR' THEN json_extract_string(e, '$.source_path') END AS sp,
         CASE WHEN json_type(e, '$.file_format') = 'VARCHAR' THEN json_extract_string(e, '$.file_format') END AS ff,
         CASE WHEN json_type(e, '$.target_table') = 'VARCHAR' THEN json_extract_string(e, '$.target_table') END AS tt
  FROM e WHERE json_type(e, '$.active') = 'BOOLEAN' AND json_extract(e, '$.active')::VARCHAR = 'true'
), checked AS (
  SELECT m.manifest_id,
         CASE WHEN m.j IS NULL THEN 'invalid_json'
              WHEN json_type(m.j) <> 'ARRAY' THEN 'not_a_list'
              WHEN count(a.manifest_id) = 0 THEN 'no_active_sources'
              WHEN bool_or(coalesce(a.sn, '') = '' OR coalesce(a.sp, '') = '' OR coalesce(a.ff, '') = '' OR coalesce(a.tt, '') = '') THEN 'missing_field'
              WHEN bool_or(lower(trim(a.sn)) NOT IN ('transactions', 'merchants', 'users')) THEN 'unknown_source'
         END AS error
  FROM m LEFT JOIN act a ON a.manifest_id = m.manifest_id
  GROUP BY m.manifest_id, m.j
)
SELECT a.manifest_id, lower(trim(a.sn)) AS source_name, a.ff AS file_format, a.sp AS source_path, a.tt AS target_table,
       json_extract_string(a.e, '$.delimiter') AS delimiter,
       CASE WHEN json_type(a.e, '$.header') = 'BOOLEAN' THEN json_extract(a.e, '$.header')::VARCHAR = 'true' END AS header,
       CAST(NULL AS VARCHAR) AS error
FROM act a JOIN checked v ON a.manifest_id = v.manifest_id WHERE v.error IS NULL
UNION ALL
SELECT manifest_id, NULL, NULL, NULL, NULL, NULL, CAST(NULL AS BOOLEAN), error FROM checked WHERE error IS NOT NULL
