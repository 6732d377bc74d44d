WITH RECURSIVE __MODEL__
SELECT line_id, source_file, strftime(arrived_at, '%Y%m%d') AS arrival_day,
       strftime(DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER), '%Y%m%d') AS day, mdn, event_ms, duration, app_id
FROM events
QUALIFY row_number() OVER (PARTITION BY line ORDER BY strftime(arrived_at, '%Y%m%d'), line_id) = 1
