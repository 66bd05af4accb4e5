WITH listed AS (
    SELECT DISTINCT program_id, unnest(course_ids) AS course_id FROM core_requirements
), wanted AS (
    SELECT * FROM listed WHERE course_id IS NOT NULL
), done AS (
    SELECT DISTINCT student_id, course_id FROM enrollments WHERE upper(trim(grade)) IN ('A', 'B', 'C', 'D')
), started AS (
    SELECT DISTINCT program_id, student_id FROM wanted JOIN done USING (course_id)
), rows_of AS (
    SELECT s.program_id, s.student_id, w.course_id, d.course_id IS NOT NULL AS has
    FROM started s
    JOIN wanted w ON w.program_id = s.program_id
    LEFT JOIN done d ON d.student_id = s.student_id AND d.course_id = w.course_id
)
SELECT program_id, student_id,
       CAST(count(*) FILTER (WHERE has) AS INTEGER) AS passed,
       coalesce(list(course_id ORDER BY course_id) FILTER (WHERE NOT has), []) AS missing,
       bool_and(has) AS complete
FROM rows_of GROUP BY program_id, student_id
