SELECT 'Departments' AS collection, count(*) AS documents FROM departments
UNION ALL SELECT 'Students', count(*) FROM students
UNION ALL SELECT 'Courses', count(*) FROM courses
UNION ALL SELECT 'Instructors', count(*) FROM instructors
UNION ALL SELECT 'Enrollments', count(*) FROM enrollments
