WITH RECURSIVE __MODEL__
SELECT mdn, CAST(count(*) AS BIGINT) AS events,
  CASE WHEN length(mdn) = 0 THEN 'empty'
       WHEN regexp_matches(mdn, '[\s\x0B\x{85}\p{Z}]') THEN 'whitespace'
       WHEN regexp_matches(mdn, '[^0-9]') THEN 'non_digit' ELSE 'length' END AS kind
FROM events WHERE NOT regexp_full_match(mdn, '[0-9]{11}') GROUP BY mdn
