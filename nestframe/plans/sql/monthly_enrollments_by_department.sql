SELECT d.name AS department, CAST(date_trunc('month', e.enrollment_date) AS DATE) AS month,
       count(*) AS enrollments, count(DISTINCT e.student_id) AS students
FROM enrollments e JOIN courses c ON c.course_id = e.course_id
LEFT JOIN departments d ON d.department_id = c.department_id
GROUP BY 1, 2
