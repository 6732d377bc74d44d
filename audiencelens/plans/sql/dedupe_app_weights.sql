WITH RECURSIVE __MODEL__
SELECT app_id, app_name, line_no, male, female, age1, age2, age3, age4, age5 FROM weights
