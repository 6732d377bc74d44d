WITH RECURSIVE __MODEL__
SELECT day || '|' || mdn || '|' || app_id || '|' || CAST(use_count AS VARCHAR) || '|' || CAST(total_duration AS VARCHAR) AS line FROM summary
