WITH RECURSIVE __MODEL__
SELECT strftime(DATE '1970-01-01' + CAST(floor(event_ms / 86400000.0) AS INTEGER), '%Y%m%d') AS day, CAST(count(DISTINCT CASE WHEN length(mdn) > 0 THEN mdn END) AS BIGINT) AS subscribers,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(duration) AS BIGINT) AS total_duration
FROM events GROUP BY 1
