WITH events AS (
    SELECT NULL AS change_id, 'snapshot' AS op, enrollment_id, student_id, course_id, grade, enrollment_date, NULL AS changed_at FROM enrollments
    UNION ALL
    SELECT DISTINCT change_id, op, enrollment_id, student_id, course_id, grade, enrollment_date, changed_at FROM enrollment_changes
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY enrollment_id ORDER BY change_id NULLS FIRST) AS valid_to FROM events
)
SELECT enrollment_id,
       CAST(row_number() OVER (PARTITION BY enrollment_id ORDER BY change_id NULLS FIRST) AS INTEGER) AS version,
       student_id, course_id, grade, enrollment_date, changed_at AS valid_from, valid_to
FROM spans WHERE op <> 'delete'
