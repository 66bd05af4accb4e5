SELECT c.course_id, count(e.enrollment_id) AS enrollments, count(DISTINCT e.student_id) AS students
FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id
GROUP BY c.course_id
