WITH RECURSIVE __MODEL__,
pred AS (
  SELECT s.mdn, CASE s.gender_segment WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' ELSE 'none' END AS pred_gender,
         CAST(s.age_band AS VARCHAR) AS pred_band, a.gender_label, a.age_band AS label_band
  FROM segments s JOIN panel_answers a ON a.mdn = s.mdn
)
SELECT 'gender' AS kind, gender_label AS label, pred_gender AS predicted, CAST(count(*) AS BIGINT) AS subscribers
FROM pred WHERE gender_label IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'age_band', CAST(label_band AS VARCHAR), pred_band, CAST(count(*) AS BIGINT)
FROM pred WHERE label_band IS NOT NULL GROUP BY 1, 2, 3
