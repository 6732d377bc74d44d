WITH RECURSIVE __MODEL__,
distinct_events AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_id) = 1)
SELECT strftime(DATE '1970-01-01' + CAST(floor(max(event_ms) / 86400000.0) AS INTEGER), '%Y%m%d') AS day, mdn, app_id, CAST(count(*) AS BIGINT) AS use_count, CAST(sum(duration) AS BIGINT) AS total_duration
FROM distinct_events GROUP BY mdn, app_id
