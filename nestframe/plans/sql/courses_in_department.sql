SELECT c.course_id AS _id, c.name, c.credits AS credit
FROM courses c
WHERE c.department_id IN (SELECT department_id FROM departments WHERE name = 'Computing and Information Science')
