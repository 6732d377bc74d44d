WITH RECURSIVE __MODEL__
SELECT day, mdn, app_id AS seed_app_id, CASE WHEN (male + female) <> 0 THEN CAST(CAST(male AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS male, CASE WHEN (male + female) <> 0 THEN CAST(CAST(female AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS female, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age1 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age1, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age2 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age2, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age3 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age3, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age4 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age4, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age5 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age5 FROM profiles_ranked WHERE rn = 1
