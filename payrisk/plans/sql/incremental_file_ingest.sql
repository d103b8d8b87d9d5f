SELECT file_path, CAST(count_if(line_no <> 1 AND NOT regexp_full_match(line, '\s*')) AS BIGINT) AS rows_ingested
FROM landed_lines WHERE feed = 'transactions'
GROUP BY file_path
