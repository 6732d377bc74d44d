WITH RECURSIVE __MODEL__
SELECT day, mdn, male, female, age1, age2, age3, age4, age5 FROM profiles WHERE length(mdn) > 0
