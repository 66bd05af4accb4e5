SELECT course_id, grade, count(*) AS enrollments FROM enrollments GROUP BY course_id, grade
