WITH ci AS (SELECT i.instructor_id, d.name AS department FROM instructors i LEFT JOIN departments d ON d.department_id = i.department_id),
     cc AS (SELECT c.course_id, d.name AS department FROM courses c LEFT JOIN departments d ON d.department_id = c.department_id),
     listed AS (SELECT DISTINCT program_id, unnest(course_ids) AS course_id FROM core_requirements)
SELECT p.program_id, ci.instructor_id,
       CAST((SELECT count(*) FROM listed l JOIN cc ON cc.course_id = l.course_id
             WHERE l.program_id = p.program_id AND cc.department IS NOT DISTINCT FROM ci.department) AS INTEGER) AS covered,
       CAST(len(p.course_ids) AS INTEGER) AS listed
FROM core_requirements p CROSS JOIN ci
