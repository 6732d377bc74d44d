WITH RECURSIVE __MODEL__,
pl AS (SELECT line_id, line, string_split(line, '|') AS f FROM profile_lines)
SELECT line_id, f[1] AS day, f[2] AS mdn, f[3] AS male, f[4] AS female, f[5] AS age1, f[6] AS age2, f[7] AS age3, f[8] AS age4, f[9] AS age5
FROM pl WHERE CASE WHEN length(rtrim(line, '|')) = 0 AND length(line) > 0 THEN 0 ELSE coalesce(len(f) - (length(line) - length(rtrim(line, '|'))), 0) END >= 9
