SELECT DISTINCT change_id, enrollment_id, changed_at, arrived_at,
       CAST(floor(date_diff('microsecond', changed_at, arrived_at) / 1000000) AS BIGINT) AS delay_seconds
FROM enrollment_changes
WHERE arrived_at > changed_at + INTERVAL 3600 SECOND
