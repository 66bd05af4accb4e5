SELECT student_id, course_id, count(*) AS times, list(enrollment_id ORDER BY enrollment_id) AS enrollment_ids
FROM enrollments GROUP BY student_id, course_id HAVING count(*) >= 2
