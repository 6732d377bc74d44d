WITH RECURSIVE __MODEL__,
-- Asia/Shanghai is UTC+8 with no daylight saving over the data's span.
local_days AS (SELECT mdn, app_id, strftime(DATE '1970-01-01' + CAST(floor((max(event_ms) + 28800000) / 86400000.0) AS INTEGER), '%Y%m%d') AS local_day FROM events GROUP BY mdn, app_id)
SELECT l.local_day AS day, p.mdn, p.male, p.female, p.age1, p.age2, p.age3, p.age4, p.age5
FROM profiles p JOIN profiles_ranked r ON r.mdn = p.mdn AND r.rn = 1
JOIN local_days l ON l.mdn = r.mdn AND l.app_id = r.app_id
