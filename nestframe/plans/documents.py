"""Migration of the registry tables into five nested document collections.

Each builder is a lazy plan of joins and ordered aggregations:

* Departments: ``_id``, ``name``.
* Students: the department name and an ordered array of enrollments, each
  with the course name and the ISO date text.
* Courses: the department name, the names of all instructors of the same
  department name, and the enrolled student ids in enrollment order.
* Instructors: the department name, email and the ids of every course of the
  same department name.
* Enrollments: flat, widened with student and course names.

"Teaches" means "shares a department name": departments with equal names
merge and a missing department matches a missing department. Each side is
aggregated per name before the many-to-many join, so instructor-course pairs
are never materialized as rows.

Array order is the child's key order: enrollments by ``enrollment_id``,
instructors by ``instructor_id``, courses by ``course_id``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import date_to_iso
from nestframe.operators.nesting import collect_ordered, embed_children, embed_values
from nestframe.operators.relate import bounded_broadcast, lookup_optional, lookup_required

COLLECTIONS = ("Departments", "Students", "Courses", "Instructors", "Enrollments")


def with_department_name(df: DataFrame, departments: DataFrame, name: str = "department") -> DataFrame:
    """Add the department name for ``department_id``; null when the id is null or unknown."""
    dim = departments.select("department_id", F.col("name").alias(name))
    return lookup_optional(df, dim, "department_id", [name])


def department_documents(departments: DataFrame) -> DataFrame:
    """Departments collection: one document per department, equal names kept apart."""
    return departments.select(F.col("department_id").alias("_id"), F.col("name"))


def _look_up(df: DataFrame, dim: DataFrame, on: str, column: str, what: str, strict: bool) -> DataFrame:
    return lookup_required(df, dim, on, [column], what=what) if strict else lookup_optional(df, dim, on, [column])


def course_names(courses: DataFrame) -> DataFrame:
    """``course_id, course_name``, for all tasks, so that enrollments aren't moved to find the names of their courses."""
    return bounded_broadcast(courses.select("course_id", F.col("name").alias("course_name")))


def enrollment_elements(enrollments: DataFrame, courses: DataFrame, strict: bool = True) -> DataFrame:
    """Enrollments widened with the course name; an unknown course fails the job if ``strict``."""
    e = enrollments.select("enrollment_id", "student_id", "course_id", "grade", "enrollment_date")
    return _look_up(e, course_names(courses), "course_id", "course_name", "enrollments.course_id", strict)


def student_documents(
    students: DataFrame,
    departments: DataFrame,
    enrollments: DataFrame,
    courses: DataFrame,
    max_elements: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Students collection: ``_id, name, department, enrollments``.

    Enrollments are ordered by ``enrollment_id``, repeats kept; a student
    without enrollments holds ``[]``. An enrollment of an unknown course fails
    the job, or has no course name if not ``strict``. The parent side is a left join, so a filter on ``_id`` reaches
    both the students and the enrollments scans; enrollments of unknown
    students are caught by the migration's reference check before any write.
    """
    base = with_department_name(students.select("student_id", "name", "department_id"), departments)
    base = base.select(F.col("student_id"), "name", "department")
    docs = embed_children(
        base,
        enrollments,
        "student_id",
        "student_id",
        {
            "course_id": F.col("course_id"),
            "course_name": F.col("course_name"),
            "grade": F.col("grade"),
            "enrollment_date": date_to_iso("enrollment_date"),
        },
        "enrollment_id",
        "enrollments",
        max_elements=max_elements,
        widen=partial(enrollment_elements, courses=courses, strict=strict),
    )
    return docs.withColumnRenamed("student_id", "_id")


def _named(df: DataFrame, departments: DataFrame, *columns: str) -> DataFrame:
    return with_department_name(df.select(*columns, "department_id"), departments).drop("department_id")


def instructor_names_by_department(instructors: DataFrame, departments: DataFrame) -> DataFrame:
    """``department, instructors``: instructor names per department name, by instructor id."""
    named = _named(instructors, departments, "instructor_id", "name")
    return collect_ordered(named, "department", "instructor_id", F.col("name"), "instructors")


def course_ids_by_department(courses: DataFrame, departments: DataFrame) -> DataFrame:
    """``department, courses_taught``: course ids per department name, ascending."""
    named = _named(courses, departments, "course_id")
    return collect_ordered(named, "department", "course_id", F.col("course_id"), "courses_taught")


def course_documents(
    courses: DataFrame,
    departments: DataFrame,
    enrollments: DataFrame,
    instructors: DataFrame,
    max_elements: int | None = None,
) -> DataFrame:
    """Courses collection: ``_id, name, department, credit, instructors, enrolled_students``.

    The two arrays are aggregated separately (joining both child tables first
    would multiply them). Enrollments of unknown courses are caught by the
    migration's reference check before any write.
    """
    base = with_department_name(courses.select("course_id", "name", "department_id", "credits"), departments)
    base = base.select("course_id", "name", "department", F.col("credits").alias("credit"))
    with_students = embed_values(
        base,
        enrollments.select("enrollment_id", "course_id", "student_id"),
        "course_id",
        "course_id",
        F.col("student_id"),
        "enrollment_id",
        "enrolled_students",
        max_elements=max_elements,
    )
    names = instructor_names_by_department(instructors, departments).withColumnRenamed("department", "__dept")
    joined = with_students.join(names, with_students["department"].eqNullSafe(names["__dept"]), "left")
    return joined.select(
        F.col("course_id").alias("_id"),
        "name",
        "department",
        "credit",
        F.coalesce("instructors", F.array().cast("array<string>")).alias("instructors"),
        "enrolled_students",
    )


def instructor_documents(instructors: DataFrame, departments: DataFrame, courses: DataFrame) -> DataFrame:
    """Instructors collection: ``_id, name, department, email, courses_taught``."""
    base = with_department_name(
        instructors.select("instructor_id", "name", "department_id", "email"), departments
    )
    taught = course_ids_by_department(courses, departments).withColumnRenamed("department", "__dept")
    joined = base.join(taught, base["department"].eqNullSafe(taught["__dept"]), "left")
    return joined.select(
        F.col("instructor_id").alias("_id"),
        "name",
        "department",
        "email",
        F.coalesce("courses_taught", F.array().cast("array<bigint>")).alias("courses_taught"),
    )


def enrollment_documents(enrollments: DataFrame, students: DataFrame, courses: DataFrame, strict: bool = True) -> DataFrame:
    """Enrollments collection: flat rows with both names and ISO date text.

    A missing student or course is an error, or a null name if not ``strict``.
    """
    e = enrollments.select("enrollment_id", "student_id", "course_id", "grade", "enrollment_date")
    student_names = students.select("student_id", F.col("name").alias("student_name"))
    e = _look_up(e, student_names, "student_id", "student_name", "enrollments.student_id", strict)
    e = _look_up(e, course_names(courses), "course_id", "course_name", "enrollments.course_id", strict)
    return e.select(
        F.col("enrollment_id").alias("_id"),
        "student_id",
        "student_name",
        "course_id",
        "course_name",
        "grade",
        date_to_iso("enrollment_date").alias("enrollment_date"),
    )


def build_collections(
    departments: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    instructors: DataFrame,
    enrollments: DataFrame,
) -> dict[str, DataFrame]:
    """The five collections as lazy plans, keyed by collection name."""
    return {
        "Departments": department_documents(departments),
        "Students": student_documents(students, departments, enrollments, courses),
        "Courses": course_documents(courses, departments, enrollments, instructors),
        "Instructors": instructor_documents(instructors, departments, courses),
        "Enrollments": enrollment_documents(enrollments, students, courses),
    }
