WITH d AS (SELECT DISTINCT change_id, enrollment_id, arrived_at FROM enrollment_changes)
SELECT c.change_id, c.enrollment_id, max(x.change_id) AS overtaken_by
FROM d c JOIN d x
  ON x.enrollment_id = c.enrollment_id AND x.change_id > c.change_id AND x.arrived_at < c.arrived_at
GROUP BY c.change_id, c.enrollment_id
