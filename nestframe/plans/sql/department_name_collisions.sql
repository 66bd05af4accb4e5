SELECT name, list(department_id ORDER BY department_id) AS department_ids
FROM departments WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
