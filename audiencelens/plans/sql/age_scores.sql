WITH RECURSIVE __MODEL__
SELECT mdn, age1, age2, age3, age4, age5 FROM profiles_unrounded
