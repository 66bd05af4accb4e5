SELECT enrollment_id, strftime(enrollment_date, '%Y-%m-%d') AS enrollment_date FROM enrollments
