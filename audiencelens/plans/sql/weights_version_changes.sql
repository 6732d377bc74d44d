WITH RECURSIVE __MODEL__
SELECT app_id, CAST(count(*) AS BIGINT) AS versions, min(line_no) AS first_line_no, max(line_no) AS current_line_no,
       count(DISTINCT (male, female, age1, age2, age3, age4, age5)) > 1 AS weights_changed, count(DISTINCT app_name) > 1 AS name_changed
FROM weight_lines GROUP BY app_id HAVING count(*) >= 2
