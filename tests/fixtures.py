"""Small registry tables built in the tests: a regular golden set and an edge set.

All names, emails and ids here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta

DEPARTMENTS = "department_id bigint, name string"
STUDENTS = "student_id bigint, name string, department_id bigint, email string"
COURSES = "course_id bigint, name string, department_id bigint, credits int"
INSTRUCTORS = "instructor_id bigint, name string, department_id bigint, email string"
ENROLLMENTS = "enrollment_id bigint, student_id bigint, course_id bigint, grade string, enrollment_date date"
CORE = "program_id bigint, program_name string, course_ids array<bigint>"


def golden(spark):
    """Ten departments, a hundred students, courses and instructors, two hundred enrollments."""

    def course_of(i):
        if i <= 100:
            return i
        if i < 110:
            return 10 * (i - 100) + 5
        return (4 + 9 * (i - 110)) % 100 + 1

    return {
        "departments": spark.createDataFrame([(i, f"d{i}") for i in range(1, 11)], DEPARTMENTS),
        "students": spark.createDataFrame(
            [(i, f"s{i}", {3: 1, 4: 3}.get(i, (i - 1) % 5 + 1), None) for i in range(1, 101)], STUDENTS
        ),
        "courses": spark.createDataFrame(
            [(i, f"c{i}", (i - 1) // 10 + 1, 4 if i in (2, 3, 7, 9) else 3) for i in range(1, 101)], COURSES
        ),
        "instructors": spark.createDataFrame(
            [(i, f"i{i}", (i - 1) % 50 // 5 + 1, None) for i in range(1, 101)], INSTRUCTORS
        ),
        "enrollments": spark.createDataFrame(
            [
                (i, (i - 1) % 100 + 1, course_of(i), "A", date(2024, 9, 1) + timedelta(i - 1))
                for i in range(1, 201)
            ],
            ENROLLMENTS,
        ),
    }


def edge(spark):
    """Rows for what a clean sample never shows: shared names, dangling ids, repeats, empties."""
    return {
        "departments": spark.createDataFrame(
            [(1, "Arts"), (2, "Bio"), (3, "Bio"), (4, "Law"), (5, "Geo")], DEPARTMENTS
        ),
        "students": spark.createDataFrame(
            [(1, "s1", 1, None), (2, "s2", 99, None), (3, "s3", 2, None)], STUDENTS
        ),
        "courses": spark.createDataFrame(
            [
                (10, "c10", 1, 3),
                (11, "c11", 1, 4),
                (20, "c20", 2, 3),
                (30, "c30", 3, 3),
                (40, "c40", None, 3),
                (50, "c50", 5, 3),
            ],
            COURSES,
        ),
        "instructors": spark.createDataFrame(
            [(1, "i1", 1, None), (2, "i2", 2, None), (3, None, 98, None), (4, "i4", 4, None), (5, "i1", 1, None)],
            INSTRUCTORS,
        ),
        "enrollments": spark.createDataFrame(
            [
                (1, 1, 10, "A", date(2024, 9, 1)),
                (2, 1, 10, None, None),
                (3, 2, 10, "B", date(2024, 9, 13)),
                (4, 2, 40, "C", date(2025, 1, 2)),
                (5, 1, 30, "A", date(2025, 2, 1)),
                (6, 1, 20, "B", date(2025, 2, 2)),
            ],
            ENROLLMENTS,
        ),
    }


def core(spark, lists):
    return spark.createDataFrame([(i + 1, f"p{i + 1}", lst) for i, lst in enumerate(lists)], CORE)
