WITH n AS (SELECT course_id, count(*) AS n FROM enrollments GROUP BY course_id)
SELECT c.course_id AS _id, c.name, coalesce(n.n, 0) AS num_enrollments
FROM courses c LEFT JOIN n ON n.course_id = c.course_id
ORDER BY num_enrollments DESC, c.course_id
LIMIT 10
