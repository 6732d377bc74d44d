WITH RECURSIVE __MODEL__
SELECT line_id, mdn, event_ms, duration, app_id FROM events
