WITH RECURSIVE __MODEL__
SELECT source_file, reason, CAST(count(*) AS BIGINT) AS lines, min(line_id) AS first_line_id
FROM usage_checked WHERE reason IS NOT NULL GROUP BY source_file, reason
