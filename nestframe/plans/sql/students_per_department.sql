SELECT d.name AS department, count(DISTINCT e.student_id) AS total_students
FROM enrollments e JOIN courses c ON c.course_id = e.course_id
LEFT JOIN departments d ON d.department_id = c.department_id
GROUP BY d.name
