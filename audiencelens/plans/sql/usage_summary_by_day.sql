WITH RECURSIVE __MODEL__
SELECT strftime(DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER), '%Y%m%d') AS day, mdn, app_id, CAST(count(*) AS BIGINT) AS use_count, CAST(sum(duration) AS BIGINT) AS total_duration FROM events GROUP BY 1, 2, 3
