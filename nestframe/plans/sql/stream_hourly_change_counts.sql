SELECT date_trunc('hour', changed_at) AS hour, op, count(DISTINCT change_id) AS changes
FROM enrollment_changes GROUP BY 1, 2
