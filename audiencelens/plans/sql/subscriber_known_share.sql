WITH RECURSIVE __MODEL__,
flagged AS (
  SELECT s.*, (length(s.app_id) > 0 AND w.app_id IS NOT NULL) AS known FROM summary s LEFT JOIN weights w ON s.app_id = w.app_id
)
SELECT mdn, CAST(sum(total_duration) AS BIGINT) AS total_duration,
       CAST(coalesce(sum(total_duration) FILTER (WHERE known), 0) AS BIGINT) AS known_duration,
       CASE WHEN sum(total_duration) <> 0 THEN coalesce(sum(total_duration) FILTER (WHERE known), 0) / sum(total_duration) END::DOUBLE AS known_share
FROM flagged GROUP BY mdn
