WITH me AS (SELECT i.instructor_id, d.name AS department FROM instructors i
            LEFT JOIN departments d ON d.department_id = i.department_id
            WHERE i.instructor_id = 40000000001),
     c AS (SELECT c.course_id, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id),
     n AS (SELECT course_id, count(*) AS n FROM enrollments GROUP BY course_id)
SELECT CAST(avg(CASE WHEN c.course_id IS NOT NULL THEN coalesce(n.n, 0) END) AS DOUBLE) AS average_enrollment
FROM me LEFT JOIN c ON me.department IS NOT DISTINCT FROM c.department
LEFT JOIN n ON n.course_id = c.course_id
GROUP BY me.instructor_id
