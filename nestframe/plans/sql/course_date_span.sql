SELECT c.course_id, min(e.enrollment_date) AS first_date, max(e.enrollment_date) AS last_date,
       count(e.enrollment_id) FILTER (WHERE e.enrollment_date IS NULL) AS undated
FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id
GROUP BY c.course_id
