WITH RECURSIVE __MODEL__
SELECT j.app_id, CAST(count(DISTINCT j.mdn) AS BIGINT) AS profiled_users, avg(p.male) AS male, avg(p.female) AS female, avg(p.age1) AS age1, avg(p.age2) AS age2, avg(p.age3) AS age3, avg(p.age4) AS age4, avg(p.age5) AS age5
FROM joined j JOIN profiles p ON p.mdn = j.mdn WHERE length(p.mdn) > 0 GROUP BY j.app_id
