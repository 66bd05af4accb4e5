WITH listed AS (SELECT DISTINCT program_id, unnest(course_ids) AS course_id FROM core_requirements)
SELECT l.program_id, c.course_id, c.name, c.credits
FROM listed l JOIN courses c ON c.course_id = l.course_id
