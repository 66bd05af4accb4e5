SELECT 'students' AS table_name, student_id AS row_id, department_id FROM students
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT 'courses', course_id, department_id FROM courses
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT 'instructors', instructor_id, department_id FROM instructors
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
