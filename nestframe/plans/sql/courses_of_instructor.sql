WITH me AS (SELECT d.name AS department FROM instructors i LEFT JOIN departments d ON d.department_id = i.department_id
            WHERE i.instructor_id = 40000000001),
     nc AS (SELECT c.*, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id)
SELECT nc.course_id AS _id, nc.name, nc.credits AS credit,
       (SELECT count(*) FROM enrollments e WHERE e.course_id = nc.course_id) AS num_enrollments
FROM me JOIN nc ON nc.department IS NOT DISTINCT FROM me.department
