WITH RECURSIVE __MODEL__
SELECT gender_segment, CAST(age_band AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS subscribers FROM segments GROUP BY 1, 2
