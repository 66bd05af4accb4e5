SELECT e.enrollment_id AS _id, e.student_id, s.name AS student_name, e.course_id, c.name AS course_name,
       e.grade, strftime(e.enrollment_date, '%Y-%m-%d') AS enrollment_date
FROM enrollments e JOIN students s ON s.student_id = e.student_id JOIN courses c ON c.course_id = e.course_id
