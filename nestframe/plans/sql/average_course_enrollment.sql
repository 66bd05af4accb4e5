WITH n AS (SELECT c.course_id, count(e.enrollment_id) AS n
           FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id GROUP BY c.course_id)
SELECT CAST(avg(n) AS DOUBLE) AS average_enrollment FROM n
