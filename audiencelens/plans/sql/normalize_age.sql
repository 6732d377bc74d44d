WITH RECURSIVE __MODEL__
SELECT app_id, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age1 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age1_share, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age2 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age2_share, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age3 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age3_share, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age4 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age4_share, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age5 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age5_share FROM weights
