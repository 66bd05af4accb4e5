SELECT student_id, name, department_id, email FROM students
