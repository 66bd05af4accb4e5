SELECT e.course_id AS key, e.student_id AS _id
FROM enrollments e WHERE e.student_id IN (SELECT student_id FROM students)
