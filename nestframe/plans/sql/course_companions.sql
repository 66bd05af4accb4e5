SELECT e.course_id, count(DISTINCT e.student_id) AS shared
FROM enrollments e
WHERE e.course_id <> 30000000001
  AND e.student_id IN (SELECT student_id FROM enrollments WHERE course_id = 30000000001)
GROUP BY e.course_id
