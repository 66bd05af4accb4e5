WITH nc AS (SELECT c.*, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id),
     ni AS (SELECT i.*, d.name AS department FROM instructors i LEFT JOIN departments d ON d.department_id = i.department_id)
SELECT i.instructor_id AS _id, i.name, i.department, i.email,
       COALESCE((SELECT list(c.course_id ORDER BY c.course_id) FROM nc c
                 WHERE c.department IS NOT DISTINCT FROM i.department), []) AS courses_taught
FROM ni i
