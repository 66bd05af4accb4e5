WITH nc AS (SELECT c.*, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id),
     ni AS (SELECT i.*, d.name AS department FROM instructors i LEFT JOIN departments d ON d.department_id = i.department_id)
SELECT c.course_id AS _id, c.name, c.department, c.credits AS credit,
       COALESCE((SELECT list(i.name ORDER BY i.instructor_id) FROM ni i
                 WHERE i.department IS NOT DISTINCT FROM c.department), []) AS instructors,
       COALESCE((SELECT list(e.student_id ORDER BY e.enrollment_id) FROM enrollments e
                 WHERE e.course_id = c.course_id), []) AS enrolled_students
FROM nc c
