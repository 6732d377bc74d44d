WITH RECURSIVE __MODEL__
SELECT (SELECT CAST(count(*) AS BIGINT) FROM usage_lines) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM events) AS valid_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM events WHERE length(mdn) = 0) AS empty_mdn_lines,
       (SELECT CAST(count(DISTINCT mdn) AS BIGINT) FROM events WHERE length(mdn) > 0) AS subscribers,
       (SELECT CAST(count(*) AS BIGINT) FROM profiles WHERE length(mdn) > 0) AS profiled,
       (SELECT CAST(count(DISTINCT mdn) AS BIGINT) FROM events WHERE length(mdn) > 0)
         - (SELECT CAST(count(*) AS BIGINT) FROM profiles WHERE length(mdn) > 0) AS unprofiled,
       (SELECT CAST(count(*) AS BIGINT) FROM weights) AS known_apps
