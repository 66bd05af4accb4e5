"""The six analytical queries, over registry tables and over the documents.

Each query exists in two forms that return the same rows:

* over the registry tables, where filters reach the Parquet scans and the
  joins are planned by Catalyst (the form the jobs run), and
* over the document collections, for users who keep only the migrated
  collections (``*_from_documents``).

Semantics kept on purpose: a student enrolled twice is listed twice; teaching
means sharing a department name (null matching null, same-name departments
merging); distinct students are counted per course department name; the
coverage test compares with the list length counting repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.relate import associate_by_attribute, resolve_references, top_k, with_parameters
from nestframe.plans.documents import with_department_name


def enrollment_counts(enrollments: DataFrame) -> DataFrame:
    """``course_id, num_enrollments``: rows per course, repeats included."""
    return enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("num_enrollments"))


def courses_with_department(courses: DataFrame, departments: DataFrame) -> DataFrame:
    return with_department_name(courses, departments)


def with_course_department(enrollments: DataFrame, courses: DataFrame, departments: DataFrame) -> DataFrame:
    """Enrollment rows (of existing courses) with their course's department name.

    The plain courses table is joined first and the department names after:
    the planner sizes each of those lookups correctly, whereas a pre-joined
    course-name table is estimated as the product of its inputs and can make
    the enrollments side the one that is broadcast.
    """
    e = enrollments.join(courses.select("course_id", "department_id"), "course_id")
    return with_department_name(e, departments).drop("department_id")


# Q1 -------------------------------------------------------------------------


def students_in_course(
    enrollments: DataFrame, students: DataFrame, departments: DataFrame, course_id: int
) -> DataFrame:
    """``student_id, name, department``: one row per enrollment in the course.

    The course filter reaches the enrollments scan, so only that course's rows
    are read and joined.
    """
    e = enrollments.filter(F.col("course_id") == F.lit(course_id)).select("student_id")
    s = with_department_name(students.select("student_id", "name", "department_id"), departments)
    return e.join(s, "student_id", "inner").select("student_id", "name", "department")


def students_in_course_from_documents(student_docs: DataFrame, course_id: int) -> DataFrame:
    """Q1 over the Students collection.

    The ``array_contains`` test skips documents without the course before the
    array is unnested, and only the ``course_id`` field of the elements is read.
    """
    hit = student_docs.filter(F.array_contains("enrollments.course_id", F.lit(course_id)))
    flat = hit.select(
        F.col("_id").alias("student_id"), "name", "department", F.explode("enrollments.course_id").alias("c")
    )
    return flat.filter(F.col("c") == F.lit(course_id)).select("student_id", "name", "department")


# Q2 -------------------------------------------------------------------------


def courses_taught(
    instructors: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """``instructor_id, course_id``: every course of the instructor's department name."""
    i = with_department_name(instructors.select("instructor_id", "department_id"), departments)
    c = with_department_name(courses.select("course_id", "department_id"), departments)
    c = c.select("course_id", F.col("department").alias("course_department"))
    return associate_by_attribute(i, c, "department", "course_department").select("instructor_id", "course_id")


def instructor_average_enrollment(
    instructors: DataFrame,
    courses: DataFrame,
    departments: DataFrame,
    enrollments: DataFrame,
    instructor_id: int,
) -> DataFrame:
    """``average_enrollment`` over the courses one instructor teaches.

    Courses without enrollments count as 0; an instructor teaching nothing
    gives one null row; an unknown instructor gives no row. Enrollments are
    counted per course with map-side partial counts, so the join with the
    instructor's courses sees one row per course.
    """
    me = instructors.filter(F.col("instructor_id") == F.lit(instructor_id))
    me = with_department_name(me.select("instructor_id", "department_id"), departments)
    c = with_department_name(courses.select("course_id", "department_id"), departments)
    c = c.select("course_id", F.col("department").alias("course_department"))
    taught = associate_by_attribute(me, c, "department", "course_department", "left")
    rows = taught.join(enrollment_counts(enrollments.select("course_id")), "course_id", "left")
    return rows.groupBy("instructor_id").agg(
        F.avg(
            F.when(F.col("course_id").isNotNull(), F.coalesce(F.col("num_enrollments"), F.lit(0)))
        ).cast("double").alias("average_enrollment")
    ).select("average_enrollment")


def instructor_average_enrollment_from_documents(
    instructor_docs: DataFrame, course_docs: DataFrame, instructor_id: int
) -> DataFrame:
    """The instructor average over the collections, as one plan (no round trip through the Spark driver)."""
    me = instructor_docs.filter(F.col("_id") == F.lit(instructor_id))
    ids = me.select(F.col("_id").alias("instructor_id"), F.explode_outer(F.array_distinct("courses_taught")).alias("cid"))
    sizes = course_docs.select(F.col("_id").alias("cid"), F.array_size("enrolled_students").alias("n"))
    rows = ids.join(sizes, "cid", "left")
    return rows.groupBy("instructor_id").agg(
        F.avg(F.when(F.col("cid").isNotNull(), F.coalesce("n", F.lit(0)))).cast("double").alias("average_enrollment")
    ).select("average_enrollment")


# Q3 -------------------------------------------------------------------------


def courses_in_department(courses: DataFrame, departments: DataFrame, department: str) -> DataFrame:
    """``_id, name, credit``: courses whose department has exactly this name."""
    ids = departments.filter(F.col("name") == F.lit(department)).select("department_id")
    hit = courses.join(ids, "department_id", "left_semi")
    return hit.select(F.col("course_id").alias("_id"), "name", F.col("credits").alias("credit"))


def courses_in_department_from_documents(course_docs: DataFrame, department: str) -> DataFrame:
    return course_docs.filter(F.col("department") == F.lit(department)).select("_id", "name", "credit")


# Q4 -------------------------------------------------------------------------


def students_per_department(enrollments: DataFrame, courses: DataFrame, departments: DataFrame) -> DataFrame:
    """``department, total_students``: distinct students per course department name."""
    e = with_course_department(enrollments.select("course_id", "student_id"), courses, departments)
    return e.groupBy("department").agg(F.count_distinct("student_id").alias("total_students"))


def students_per_department_from_documents(course_docs: DataFrame) -> DataFrame:
    flat = course_docs.select("department", F.explode("enrolled_students").alias("student_id"))
    return flat.groupBy("department").agg(F.count_distinct("student_id").alias("total_students"))


# Q5 -------------------------------------------------------------------------


def core_lists(core_requirements: DataFrame) -> DataFrame:
    """``program_id, course_id``: distinct listed course ids per program."""
    return core_requirements.select("program_id", F.explode(F.array_distinct("course_ids")).alias("course_id"))


def core_coverage(
    core_requirements: DataFrame, instructors: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """``program_id, instructor_id, covered``, for pairs with at least one taught listed course.

    Listed courses are grouped per (program, department name) first, then
    matched to instructors by name: the join is on the name, never a pairing of
    every instructor with every program.
    """
    listed = core_lists(core_requirements)
    c = courses_with_department(courses.select("course_id", "department_id"), departments)
    per_name = (
        listed.join(c.select("course_id", "department"), "course_id")
        .groupBy("program_id", "department")
        .agg(F.count(F.lit(1)).cast("int").alias("covered"))
        .withColumnRenamed("department", "__dept")
    )
    i = with_department_name(instructors.select("instructor_id", "department_id"), departments)
    pairs = i.join(per_name, i["department"].eqNullSafe(per_name["__dept"]))
    return pairs.select("program_id", "instructor_id", "covered")


def instructors_covering_core(
    core_requirements: DataFrame, instructors: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """``program_id, _id, name``: instructors teaching every course of a core list.

    Relational division by counting: the distinct listed courses taught must
    equal the list length with repeats, so a repeat matches nobody and an empty
    list matches every instructor (the only case that pairs whole tables, and
    only with the programs whose list is empty).
    """
    sizes = core_requirements.select("program_id", F.array_size("course_ids").alias("listed"))
    covered = core_coverage(core_requirements, instructors, courses, departments).join(sizes, "program_id")
    full = covered.filter(F.col("covered") == F.col("listed")).select("program_id", "instructor_id")
    empty = sizes.filter(F.col("listed") == 0).select("program_id")
    everyone = with_parameters(instructors.select("instructor_id"), empty)
    hits = full.unionByName(everyone.select("program_id", "instructor_id"))
    names = instructors.select("instructor_id", "name")
    return hits.join(names, "instructor_id").select("program_id", F.col("instructor_id").alias("_id"), "name")


def instructors_covering_courses_from_documents(instructor_docs: DataFrame, core: Sequence[int]) -> DataFrame:
    """Q5 over the Instructors collection for a literal core list."""
    listed = F.array(*[F.lit(int(v)).cast("bigint") for v in core]) if core else F.array().cast("array<bigint>")
    hit = instructor_docs.filter(F.array_size(F.array_intersect("courses_taught", listed)) == F.lit(len(core)))
    return hit.select("_id", "name")


# Q6 -------------------------------------------------------------------------


def course_sizes(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``course_id, name, num_enrollments`` for every course, 0 when none."""
    counts = enrollment_counts(enrollments.select("course_id"))
    return courses.select("course_id", "name").join(counts, "course_id", "left").select(
        "course_id", "name", F.coalesce("num_enrollments", F.lit(0)).alias("num_enrollments")
    )


def top_enrolled_courses(courses: DataFrame, enrollments: DataFrame, k: int = 10) -> DataFrame:
    """``_id, name, num_enrollments``: the k largest courses, ties by id."""
    ranked = top_k(course_sizes(courses, enrollments), "num_enrollments", k, ["course_id"])
    return ranked.select(F.col("course_id").alias("_id"), "name", "num_enrollments")


def top_courses_from_documents(course_docs: DataFrame, k: int = 10) -> DataFrame:
    sized = course_docs.select("_id", "name", F.array_size("enrolled_students").cast("bigint").alias("num_enrollments"))
    return top_k(sized, "num_enrollments", k, ["_id"])


# All six ----------------------------------------------------------------------


def instructors_covering_core_from_documents(instructor_docs: DataFrame, core_requirements: DataFrame) -> DataFrame:
    """``program_id, _id, name``: instructors whose documents list every course of a core list."""
    pairs = with_parameters(instructor_docs.select("_id", "name", "courses_taught"), core_requirements.select("program_id", "course_ids"))
    common = F.array_size(F.array_intersect("courses_taught", "course_ids"))
    return pairs.filter(common == F.array_size("course_ids")).select("program_id", "_id", "name")


def report_from_documents(
    student_docs: DataFrame, course_docs: DataFrame, instructor_docs: DataFrame, core_requirements: DataFrame, course_id: int, instructor_id: int, department: str, k: int
) -> DataFrame:
    """``query, program_id, _id, name, department, value``: the answers to all six questions, from documents alone.

    ``value`` holds an answer's number; columns that an answer lacks are null.
    """
    # Only the documents that the instructor refers to are looked at for the average.
    taught = resolve_references(instructor_docs.filter(F.col("_id") == instructor_id), "courses_taught", course_docs)
    answers = {
        "students_in_course": students_in_course_from_documents(student_docs, course_id).withColumnRenamed("student_id", "_id"),
        "instructor_average_enrollment": instructor_average_enrollment_from_documents(instructor_docs, taught, instructor_id).withColumnRenamed(
            "average_enrollment", "value"
        ),
        "courses_in_department": courses_in_department_from_documents(course_docs, department).withColumnRenamed("credit", "value"),
        "students_per_department": students_per_department_from_documents(course_docs).withColumnRenamed("total_students", "value"),
        "instructors_covering_core": instructors_covering_core_from_documents(instructor_docs, core_requirements),
        "top_enrolled_courses": top_courses_from_documents(course_docs, k).withColumnRenamed("num_enrollments", "value"),
    }
    kinds = {"program_id": "long", "_id": "long", "name": "string", "department": "string", "value": "double"}
    parts = [
        answer.select(F.lit(query).alias("query"), *[(F.col(name) if name in answer.columns else F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])
        for query, answer in answers.items()
    ]
    return reduce(DataFrame.unionByName, parts)
