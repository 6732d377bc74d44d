WITH RECURSIVE __MODEL__
SELECT mdn AS row_key, 'draw' AS family, 'mdn' AS qualifier, mdn AS value FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'male', male FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'female', female FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'age1', age1 FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'age2', age2 FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'age3', age3 FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'age4', age4 FROM store_rows
UNION ALL
SELECT mdn, 'draw', 'age5', age5 FROM store_rows
