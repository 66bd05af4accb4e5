WITH ci AS (SELECT i.instructor_id, i.name, d.name AS department FROM instructors i LEFT JOIN departments d ON d.department_id = i.department_id),
     cc AS (SELECT c.course_id, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id),
     listed AS (SELECT DISTINCT program_id, unnest(course_ids) AS course_id FROM core_requirements),
     cov AS (SELECT l.program_id, ci.instructor_id, count(*) AS covered
             FROM listed l JOIN cc ON cc.course_id = l.course_id
             JOIN ci ON ci.department IS NOT DISTINCT FROM cc.department
             GROUP BY 1, 2)
SELECT p.program_id, ci.instructor_id AS _id, ci.name
FROM core_requirements p CROSS JOIN ci
LEFT JOIN cov ON cov.program_id = p.program_id AND cov.instructor_id = ci.instructor_id
WHERE coalesce(cov.covered, 0) = len(p.course_ids)
