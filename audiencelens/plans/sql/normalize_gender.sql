WITH RECURSIVE __MODEL__
SELECT app_id, CASE WHEN (male + female) <> 0 THEN CAST(CAST(male AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS male_share, CASE WHEN (male + female) <> 0 THEN CAST(CAST(female AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS female_share FROM weights
