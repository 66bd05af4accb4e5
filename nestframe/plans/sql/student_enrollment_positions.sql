SELECT e.student_id,
       CAST(row_number() OVER (PARTITION BY e.student_id ORDER BY e.enrollment_id) - 1 AS INTEGER) AS position,
       e.course_id, e.grade
FROM enrollments e
