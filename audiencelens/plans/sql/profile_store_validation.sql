WITH RECURSIVE __MODEL__,
checked AS (
  SELECT mdn, list_filter([CASE WHEN NOT coalesce(regexp_full_match(male, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'male' END, CASE WHEN NOT coalesce(regexp_full_match(female, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'female' END, CASE WHEN NOT coalesce(regexp_full_match(age1, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'age1' END, CASE WHEN NOT coalesce(regexp_full_match(age2, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'age2' END, CASE WHEN NOT coalesce(regexp_full_match(age3, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'age3' END, CASE WHEN NOT coalesce(regexp_full_match(age4, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'age4' END, CASE WHEN NOT coalesce(regexp_full_match(age5, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'age5' END], lambda x: x IS NOT NULL) AS bad_cells
  FROM profile_store
)
SELECT mdn, bad_cells FROM checked WHERE len(bad_cells) > 0
