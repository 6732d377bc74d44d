WITH RECURSIVE __MODEL__
SELECT app_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT mdn) AS BIGINT) AS subscribers, CAST(sum(duration) AS BIGINT) AS total_duration
FROM events WHERE length(app_id) > 0 AND app_id NOT IN (SELECT app_id FROM weights) GROUP BY app_id
