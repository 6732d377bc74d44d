WITH RECURSIVE __MODEL__,
flagged AS (
  SELECT e.*, (length(e.app_id) > 0 AND w.app_id IS NOT NULL) AS known FROM events e LEFT JOIN weights w ON e.app_id = w.app_id
)
SELECT strftime(DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER), '%Y%m%d') AS day, CAST(sum(duration) AS BIGINT) AS total_duration,
       CAST(coalesce(sum(duration) FILTER (WHERE known), 0) AS BIGINT) AS known_duration,
       CAST(count(*) FILTER (WHERE length(app_id) = 0) AS BIGINT) AS empty_app_lines,
       CASE WHEN sum(duration) <> 0 THEN coalesce(sum(duration) FILTER (WHERE known), 0) / sum(duration) END::DOUBLE AS known_share
FROM flagged GROUP BY 1
