SELECT name FROM students
