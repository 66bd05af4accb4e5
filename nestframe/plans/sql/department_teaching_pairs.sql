WITH ni AS (SELECT d.name AS department, count(*) AS n FROM instructors i
            LEFT JOIN departments d ON d.department_id = i.department_id GROUP BY 1),
     nc AS (SELECT d.name AS department, count(*) AS n FROM courses c
            LEFT JOIN departments d ON d.department_id = c.department_id GROUP BY 1)
SELECT coalesce(ni.department, nc.department) AS department,
       coalesce(ni.n, 0) AS instructors, coalesce(nc.n, 0) AS courses,
       coalesce(ni.n, 0) * coalesce(nc.n, 0) AS pairs
FROM ni FULL OUTER JOIN nc ON ni.department IS NOT DISTINCT FROM nc.department
