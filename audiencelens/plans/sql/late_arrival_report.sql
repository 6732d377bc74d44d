WITH RECURSIVE __MODEL__,
all_days AS (SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d') AS arrival_day, CAST(count(*) AS BIGINT) AS lines FROM usage_lines GROUP BY 1),
valid_days AS (
  SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d') AS arrival_day, CAST(count(*) AS BIGINT) AS valid_lines,
         CAST(count(*) FILTER (WHERE epoch_ms(arrived_at) - event_ms >= 86400000) AS BIGINT) AS late_lines,
         max(epoch_ms(arrived_at) - event_ms) AS max_delay_ms
  FROM events GROUP BY 1
)
SELECT a.arrival_day, a.lines, coalesce(v.valid_lines, 0) AS valid_lines, coalesce(v.late_lines, 0) AS late_lines, v.max_delay_ms
FROM all_days a LEFT JOIN valid_days v USING (arrival_day)
