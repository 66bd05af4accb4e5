WITH taken AS (
    SELECT DISTINCT student_id, CAST(year(enrollment_date) AS INTEGER) AS year FROM enrollments WHERE enrollment_date IS NOT NULL
), cohorts AS (
    SELECT student_id, min(year) AS cohort FROM taken GROUP BY student_id
), people AS (
    SELECT c.student_id, c.cohort, d.name AS department
    FROM cohorts c JOIN students s USING (student_id) LEFT JOIN departments d ON d.department_id = s.department_id
), years AS (
    SELECT CAST(unnest(range((SELECT min(year) FROM taken), (SELECT max(year) + 1 FROM taken))) AS INTEGER) AS year
)
SELECT p.department, p.cohort, y.year, count(*) AS students, count(t.student_id) AS active
FROM people p JOIN years y ON y.year >= p.cohort
LEFT JOIN taken t ON t.student_id = p.student_id AND t.year = y.year
GROUP BY ALL
