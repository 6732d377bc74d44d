WITH RECURSIVE __MODEL__,
glued AS (
  SELECT mdn || app_id AS usage_key, CAST(count(*) AS BIGINT) AS use_count, CAST(sum(duration) AS BIGINT) AS total_duration,
         max(struct_pack(e := event_ms, m := mdn, a := app_id)) AS last
  FROM events GROUP BY mdn || app_id
)
SELECT usage_key, strftime(DATE '1970-01-01' + CAST(floor(last.e / 86400000.0) AS INTEGER), '%Y%m%d') AS day, last.m AS mdn, last.a AS app_id, use_count, total_duration FROM glued
