SELECT sd.name AS department,
       count(*) FILTER (WHERE sd.name IS NOT DISTINCT FROM cd.name) AS same_name,
       count(*) FILTER (WHERE sd.name IS DISTINCT FROM cd.name) AS other_name
FROM enrollments e
JOIN students s ON s.student_id = e.student_id
JOIN courses c ON c.course_id = e.course_id
LEFT JOIN departments sd ON sd.department_id = s.department_id
LEFT JOIN departments cd ON cd.department_id = c.department_id
GROUP BY sd.name
