WITH RECURSIVE __MODEL__
SELECT c.line_no, coalesce(c.app_id, '') AS app_id,
  CASE WHEN c.kept < 9 THEN 'too_few_fields'
       WHEN c.male IS NULL OR c.female IS NULL OR c.age1 IS NULL OR c.age2 IS NULL OR c.age3 IS NULL OR c.age4 IS NULL OR c.age5 IS NULL THEN 'bad_number'
       ELSE 'superseded' END AS status
FROM weight_checked c WHERE c.line_no NOT IN (SELECT line_no FROM weights)
