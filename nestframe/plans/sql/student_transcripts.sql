WITH graded AS (
    SELECT *, CASE WHEN upper(trim(grade)) IN ('A', 'B', 'C', 'D', 'F') THEN upper(trim(grade)) END AS letter FROM enrollments
), taken AS (
    SELECT student_id, course_id, count(*) AS attempts, arg_max(letter, enrollment_id) FILTER (WHERE letter IS NOT NULL) AS grade
    FROM graded GROUP BY ALL
), detail AS (
    SELECT t.*, c.name AS course_name, c.credits, coalesce(c.credits, 0) AS weight,
           CASE t.grade WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 WHEN 'F' THEN 0 END AS points
    FROM taken t LEFT JOIN courses c USING (course_id)
), totals AS (
    SELECT student_id,
           list({'course_id': course_id, 'course_name': course_name, 'credits': credits, 'attempts': attempts, 'grade': grade} ORDER BY course_id) AS courses,
           sum(weight) FILTER (WHERE points > 0) AS earned,
           sum(weight * points) / nullif(sum(weight) FILTER (WHERE points IS NOT NULL), 0) AS grade_average
    FROM detail GROUP BY student_id
)
SELECT s.student_id AS _id, s.name, coalesce(t.courses, []) AS courses, CAST(coalesce(t.earned, 0) AS BIGINT) AS credits_earned, t.grade_average
FROM students s LEFT JOIN totals t USING (student_id)
