SELECT s.student_id, s.name, d.name AS department
FROM enrollments e
JOIN students s ON s.student_id = e.student_id
LEFT JOIN departments d ON d.department_id = s.department_id
WHERE e.course_id = 30000000001
