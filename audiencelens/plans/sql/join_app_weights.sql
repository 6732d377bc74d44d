WITH RECURSIVE __MODEL__
SELECT day, mdn, app_id, use_count, total_duration, app_name, male, female, age1, age2, age3, age4, age5 FROM joined
