WITH RECURSIVE __MODEL__,
per_app AS (
  SELECT app_id, CAST(sum(duration) AS BIGINT) AS total_duration,
         CAST(count(DISTINCT CASE WHEN length(mdn) > 0 THEN mdn END) AS BIGINT) AS subscribers
  FROM events WHERE length(app_id) > 0 GROUP BY app_id
)
SELECT CAST(row_number() OVER (ORDER BY total_duration DESC, app_id) AS INTEGER) AS rank, app_id, total_duration, subscribers
FROM per_app ORDER BY total_duration DESC, app_id LIMIT 20
