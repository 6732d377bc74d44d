WITH RECURSIVE __MODEL__
SELECT line_no, app_id, app_name, male, female, age1, age2, age3, age4, age5 FROM weight_lines
