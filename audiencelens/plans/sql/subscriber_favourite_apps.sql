WITH RECURSIVE __MODEL__,
used AS (SELECT * FROM joined WHERE length(mdn) > 0 AND total_duration > 0),
scored AS (
  SELECT mdn, app_id, app_name,
         total_duration / sum(total_duration) OVER (PARTITION BY mdn)
           * ln((SELECT count(DISTINCT mdn) FROM used) / count(*) OVER (PARTITION BY app_id)) AS score
  FROM used
)
SELECT mdn, CAST(row_number() OVER (PARTITION BY mdn ORDER BY score DESC, app_id) AS INTEGER) AS rank, app_id, app_name, score
FROM scored WHERE score > 0
QUALIFY rank <= 3
