SELECT s.student_id AS _id, s.name, d.name AS department,
       COALESCE((SELECT list({'course_id': e.course_id, 'course_name': c.name, 'grade': e.grade,
                              'enrollment_date': strftime(e.enrollment_date, '%Y-%m-%d')}
                             ORDER BY e.enrollment_id)
                 FROM enrollments e JOIN courses c ON c.course_id = e.course_id
                 WHERE e.student_id = s.student_id), []) AS enrollments
FROM students s LEFT JOIN departments d ON d.department_id = s.department_id
