WITH RECURSIVE __MODEL__
SELECT n.mdn,
  CAST(CAST(o.male <> n.male AS INTEGER) + CAST(o.female <> n.female AS INTEGER) + CAST(o.age1 <> n.age1 AS INTEGER) + CAST(o.age2 <> n.age2 AS INTEGER) + CAST(o.age3 <> n.age3 AS INTEGER) + CAST(o.age4 <> n.age4 AS INTEGER) + CAST(o.age5 <> n.age5 AS INTEGER) AS INTEGER) AS changed_cells,
  greatest(CASE WHEN coalesce(regexp_full_match(o.male, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.male AS DOUBLE) - CAST(o.male AS DOUBLE)) END, CASE WHEN coalesce(regexp_full_match(o.female, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.female AS DOUBLE) - CAST(o.female AS DOUBLE)) END, CASE WHEN coalesce(regexp_full_match(o.age1, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.age1 AS DOUBLE) - CAST(o.age1 AS DOUBLE)) END, CASE WHEN coalesce(regexp_full_match(o.age2, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.age2 AS DOUBLE) - CAST(o.age2 AS DOUBLE)) END, CASE WHEN coalesce(regexp_full_match(o.age3, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.age3 AS DOUBLE) - CAST(o.age3 AS DOUBLE)) END, CASE WHEN coalesce(regexp_full_match(o.age4, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.age4 AS DOUBLE) - CAST(o.age4 AS DOUBLE)) END, CASE WHEN coalesce(regexp_full_match(o.age5, '-?[0-9]+(\.[0-9]+)?'), false) THEN abs(CAST(n.age5 AS DOUBLE) - CAST(o.age5 AS DOUBLE)) END) AS max_abs_change
FROM profile_store o JOIN store_rows n ON o.mdn = n.mdn
