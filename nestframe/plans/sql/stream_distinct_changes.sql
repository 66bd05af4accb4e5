SELECT DISTINCT change_id, op, enrollment_id, student_id, course_id, grade, enrollment_date, changed_at, arrived_at
FROM enrollment_changes
