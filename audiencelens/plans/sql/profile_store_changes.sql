WITH RECURSIVE __MODEL__
SELECT coalesce(o.mdn, n.mdn) AS mdn,
  CASE WHEN o.mdn IS NULL THEN 'inserted' WHEN n.mdn IS NULL THEN 'kept'
       WHEN o.male IS NOT DISTINCT FROM n.male AND o.female IS NOT DISTINCT FROM n.female AND o.age1 IS NOT DISTINCT FROM n.age1 AND o.age2 IS NOT DISTINCT FROM n.age2 AND o.age3 IS NOT DISTINCT FROM n.age3 AND o.age4 IS NOT DISTINCT FROM n.age4 AND o.age5 IS NOT DISTINCT FROM n.age5 THEN 'unchanged' ELSE 'updated' END AS status
FROM profile_store o FULL OUTER JOIN store_rows n ON o.mdn = n.mdn
