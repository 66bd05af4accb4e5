SELECT department_id AS _id, name FROM departments
