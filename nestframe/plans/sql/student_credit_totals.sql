SELECT s.student_id,
       count(e.enrollment_id) AS enrollments,
       CAST(coalesce(sum(c.credits), 0) AS BIGINT) AS credits,
       count(DISTINCT e.course_id) AS courses
FROM students s
LEFT JOIN enrollments e ON e.student_id = s.student_id
LEFT JOIN courses c ON c.course_id = e.course_id
GROUP BY s.student_id
