SELECT CAST(row_number() OVER (ORDER BY e.enrollment_id) - 1 AS INTEGER) AS position,
       e.course_id, c.name AS course_name, e.grade, strftime(e.enrollment_date, '%Y-%m-%d') AS enrollment_date
FROM enrollments e JOIN courses c ON c.course_id = e.course_id
WHERE e.student_id = 20000000001 AND e.student_id IN (SELECT student_id FROM students)
