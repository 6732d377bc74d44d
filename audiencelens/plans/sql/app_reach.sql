WITH RECURSIVE __MODEL__
SELECT e.app_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT CASE WHEN length(e.mdn) > 0 THEN e.mdn END) AS BIGINT) AS subscribers,
       CAST(sum(e.duration) AS BIGINT) AS total_duration, bool_or(w.app_id IS NOT NULL) AS in_catalog
FROM events e LEFT JOIN weights w ON e.app_id = w.app_id
WHERE length(e.app_id) > 0 GROUP BY e.app_id
