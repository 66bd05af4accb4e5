WITH ni AS (SELECT i.instructor_id, d.name AS department FROM instructors i LEFT JOIN departments d ON d.department_id = i.department_id),
     nc AS (SELECT c.course_id, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id)
SELECT ni.instructor_id,
       (SELECT count(*) FROM nc WHERE nc.department IS NOT DISTINCT FROM ni.department) AS courses,
       (SELECT count(*) FROM enrollments e JOIN nc ON nc.course_id = e.course_id
         WHERE nc.department IS NOT DISTINCT FROM ni.department) AS enrollments,
       (SELECT count(DISTINCT e.student_id) FROM enrollments e JOIN nc ON nc.course_id = e.course_id
         WHERE nc.department IS NOT DISTINCT FROM ni.department) AS students
FROM ni
