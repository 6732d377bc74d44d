WITH RECURSIVE __MODEL__
SELECT mdn, male, female FROM profiles_unrounded
