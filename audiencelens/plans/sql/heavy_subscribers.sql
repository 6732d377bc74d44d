WITH RECURSIVE __MODEL__,
per_mdn AS (
  SELECT mdn, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT app_id) AS BIGINT) AS apps,
         CAST(sum(duration) AS BIGINT) AS total_duration
  FROM events WHERE length(mdn) > 0 GROUP BY mdn
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, mdn) AS INTEGER) AS rank, mdn, events, apps, total_duration
FROM per_mdn ORDER BY events DESC, mdn LIMIT 100
