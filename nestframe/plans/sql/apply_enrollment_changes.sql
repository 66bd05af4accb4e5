WITH d AS (SELECT DISTINCT * FROM enrollment_changes),
     w AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY change_id DESC) = 1)
SELECT e.enrollment_id, e.student_id, e.course_id, e.grade, e.enrollment_date
FROM enrollments e WHERE e.enrollment_id NOT IN (SELECT enrollment_id FROM w)
UNION ALL
SELECT enrollment_id, student_id, course_id, grade, enrollment_date FROM w WHERE op <> 'delete'
