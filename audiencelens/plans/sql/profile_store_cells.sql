WITH RECURSIVE __MODEL__
SELECT mdn AS row_key, 'draw' AS family, 'mdn' AS qualifier, mdn AS value FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'male', male FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'female', female FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'age1', age1 FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'age2', age2 FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'age3', age3 FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'age4', age4 FROM profile_store
UNION ALL
SELECT mdn, 'draw', 'age5', age5 FROM profile_store
