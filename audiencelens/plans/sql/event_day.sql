WITH RECURSIVE __MODEL__
-- Asia/Shanghai is UTC+8 with no daylight saving over the data's span.
SELECT line_id, strftime(DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER), '%Y%m%d') AS day_utc, strftime(DATE '1970-01-01' + CAST(floor((event_ms + 28800000) / 86400000.0) AS INTEGER), '%Y%m%d') AS day_local FROM events
