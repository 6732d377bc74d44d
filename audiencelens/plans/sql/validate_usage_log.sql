WITH RECURSIVE __MODEL__
SELECT line_id, source_file, reason FROM usage_checked WHERE reason IS NOT NULL
