WITH RECURSIVE __MODEL__
SELECT line_id, CAST(len(f) AS INTEGER) AS field_count, f AS fields FROM usage_split
