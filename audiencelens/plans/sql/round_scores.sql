WITH RECURSIVE __MODEL__,
sh AS (SELECT app_id, CASE WHEN (male + female) <> 0 THEN CAST(CAST(male AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS male, CASE WHEN (male + female) <> 0 THEN CAST(CAST(female AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS female, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age1 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age1, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age2 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age2, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age3 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age3, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age4 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age4, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age5 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age5 FROM weights)
SELECT app_id, CASE WHEN male < 0 AND ((floor(abs(male) * 1000.0) + CASE WHEN ((abs(male) * 2048.0 - (floor(abs(male) * 1000.0) * 2.0 + 1.0)) - abs(male) * 32.0) >= abs(male) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(male) * 1000.0) + CASE WHEN ((abs(male) * 2048.0 - (floor(abs(male) * 1000.0) * 2.0 + 1.0)) - abs(male) * 32.0) >= abs(male) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(male) * 1000.0) + CASE WHEN ((abs(male) * 2048.0 - (floor(abs(male) * 1000.0) * 2.0 + 1.0)) - abs(male) * 32.0) >= abs(male) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS male, CASE WHEN female < 0 AND ((floor(abs(female) * 1000.0) + CASE WHEN ((abs(female) * 2048.0 - (floor(abs(female) * 1000.0) * 2.0 + 1.0)) - abs(female) * 32.0) >= abs(female) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(female) * 1000.0) + CASE WHEN ((abs(female) * 2048.0 - (floor(abs(female) * 1000.0) * 2.0 + 1.0)) - abs(female) * 32.0) >= abs(female) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(female) * 1000.0) + CASE WHEN ((abs(female) * 2048.0 - (floor(abs(female) * 1000.0) * 2.0 + 1.0)) - abs(female) * 32.0) >= abs(female) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS female, CASE WHEN age1 < 0 AND ((floor(abs(age1) * 1000.0) + CASE WHEN ((abs(age1) * 2048.0 - (floor(abs(age1) * 1000.0) * 2.0 + 1.0)) - abs(age1) * 32.0) >= abs(age1) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age1) * 1000.0) + CASE WHEN ((abs(age1) * 2048.0 - (floor(abs(age1) * 1000.0) * 2.0 + 1.0)) - abs(age1) * 32.0) >= abs(age1) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age1) * 1000.0) + CASE WHEN ((abs(age1) * 2048.0 - (floor(abs(age1) * 1000.0) * 2.0 + 1.0)) - abs(age1) * 32.0) >= abs(age1) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age1, CASE WHEN age2 < 0 AND ((floor(abs(age2) * 1000.0) + CASE WHEN ((abs(age2) * 2048.0 - (floor(abs(age2) * 1000.0) * 2.0 + 1.0)) - abs(age2) * 32.0) >= abs(age2) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age2) * 1000.0) + CASE WHEN ((abs(age2) * 2048.0 - (floor(abs(age2) * 1000.0) * 2.0 + 1.0)) - abs(age2) * 32.0) >= abs(age2) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age2) * 1000.0) + CASE WHEN ((abs(age2) * 2048.0 - (floor(abs(age2) * 1000.0) * 2.0 + 1.0)) - abs(age2) * 32.0) >= abs(age2) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age2, CASE WHEN age3 < 0 AND ((floor(abs(age3) * 1000.0) + CASE WHEN ((abs(age3) * 2048.0 - (floor(abs(age3) * 1000.0) * 2.0 + 1.0)) - abs(age3) * 32.0) >= abs(age3) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age3) * 1000.0) + CASE WHEN ((abs(age3) * 2048.0 - (floor(abs(age3) * 1000.0) * 2.0 + 1.0)) - abs(age3) * 32.0) >= abs(age3) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age3) * 1000.0) + CASE WHEN ((abs(age3) * 2048.0 - (floor(abs(age3) * 1000.0) * 2.0 + 1.0)) - abs(age3) * 32.0) >= abs(age3) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age3, CASE WHEN age4 < 0 AND ((floor(abs(age4) * 1000.0) + CASE WHEN ((abs(age4) * 2048.0 - (floor(abs(age4) * 1000.0) * 2.0 + 1.0)) - abs(age4) * 32.0) >= abs(age4) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age4) * 1000.0) + CASE WHEN ((abs(age4) * 2048.0 - (floor(abs(age4) * 1000.0) * 2.0 + 1.0)) - abs(age4) * 32.0) >= abs(age4) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age4) * 1000.0) + CASE WHEN ((abs(age4) * 2048.0 - (floor(abs(age4) * 1000.0) * 2.0 + 1.0)) - abs(age4) * 32.0) >= abs(age4) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age4, CASE WHEN age5 < 0 AND ((floor(abs(age5) * 1000.0) + CASE WHEN ((abs(age5) * 2048.0 - (floor(abs(age5) * 1000.0) * 2.0 + 1.0)) - abs(age5) * 32.0) >= abs(age5) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age5) * 1000.0) + CASE WHEN ((abs(age5) * 2048.0 - (floor(abs(age5) * 1000.0) * 2.0 + 1.0)) - abs(age5) * 32.0) >= abs(age5) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age5) * 1000.0) + CASE WHEN ((abs(age5) * 2048.0 - (floor(abs(age5) * 1000.0) * 2.0 + 1.0)) - abs(age5) * 32.0) >= abs(age5) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age5 FROM sh
