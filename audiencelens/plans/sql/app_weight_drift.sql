WITH RECURSIVE __MODEL__,
lab AS (SELECT * FROM panel_answers WHERE gender_label IS NOT NULL OR age_band IS NOT NULL),
u AS (SELECT s.mdn, s.app_id, s.total_duration AS t, lab.gender_label, lab.age_band FROM summary s JOIN lab ON lab.mdn = s.mdn WHERE length(s.app_id) > 0),
agg AS (
  SELECT app_id, CAST(count(*) AS BIGINT) AS labelled_users,
    coalesce(sum(t) FILTER (WHERE gender_label = 'M'), 0) AS tm, coalesce(sum(t) FILTER (WHERE gender_label = 'F'), 0) AS tf,
    coalesce(sum(t) FILTER (WHERE age_band = 1), 0) AS t1, coalesce(sum(t) FILTER (WHERE age_band = 2), 0) AS t2, coalesce(sum(t) FILTER (WHERE age_band = 3), 0) AS t3, coalesce(sum(t) FILTER (WHERE age_band = 4), 0) AS t4, coalesce(sum(t) FILTER (WHERE age_band = 5), 0) AS t5
  FROM u GROUP BY app_id
),
est AS (
  SELECT app_id, labelled_users,
    CASE WHEN tm + tf <> 0 THEN tm / (tm + tf) ELSE 0.0 END::DOUBLE AS male,
    CASE WHEN tm + tf <> 0 THEN tf / (tm + tf) ELSE 0.0 END::DOUBLE AS female,
    CASE WHEN t1 + t2 + t3 + t4 + t5 <> 0 THEN t1 / (t1 + t2 + t3 + t4 + t5) ELSE 0.0 END::DOUBLE AS age1, CASE WHEN t1 + t2 + t3 + t4 + t5 <> 0 THEN t2 / (t1 + t2 + t3 + t4 + t5) ELSE 0.0 END::DOUBLE AS age2, CASE WHEN t1 + t2 + t3 + t4 + t5 <> 0 THEN t3 / (t1 + t2 + t3 + t4 + t5) ELSE 0.0 END::DOUBLE AS age3, CASE WHEN t1 + t2 + t3 + t4 + t5 <> 0 THEN t4 / (t1 + t2 + t3 + t4 + t5) ELSE 0.0 END::DOUBLE AS age4, CASE WHEN t1 + t2 + t3 + t4 + t5 <> 0 THEN t5 / (t1 + t2 + t3 + t4 + t5) ELSE 0.0 END::DOUBLE AS age5
  FROM agg
),
sh AS (SELECT app_id, CASE WHEN (male + female) <> 0 THEN CAST(CAST(male AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS male, CASE WHEN (male + female) <> 0 THEN CAST(CAST(female AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS female, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age1 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age1, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age2 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age2, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age3 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age3, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age4 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age4, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age5 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age5 FROM weights)
SELECT sh.app_id, est.labelled_users,
  abs(sh.male - est.male) + abs(sh.female - est.female) AS gender_l1,
  abs(sh.age1 - est.age1) + abs(sh.age2 - est.age2) + abs(sh.age3 - est.age3) + abs(sh.age4 - est.age4) + abs(sh.age5 - est.age5) AS age_l1
FROM sh JOIN est ON sh.app_id = est.app_id
