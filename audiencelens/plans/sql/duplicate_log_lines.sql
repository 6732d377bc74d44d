SELECT line, CAST(count(*) AS BIGINT) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM usage_lines GROUP BY line HAVING count(*) >= 2
