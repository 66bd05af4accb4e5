"""Registry analytics: counts, spans, reach and integrity findings.

All are single plans of filters, joins and grouped aggregations. Counting
queries aggregate before they join wherever the join only adds attributes, so
the shuffle carries one row per group rather than one per enrollment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import date_to_iso
from nestframe.operators.ranking import position_within
from nestframe.operators.relate import associate_by_attribute, in_even_tasks, with_parameters
from nestframe.plans.documents import with_department_name
from nestframe.plans.queries import core_coverage, core_lists, course_sizes, enrollment_counts, with_course_department
from nestframe.sources.collections import sql_over_collections


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).alias(c)


def course_grade_distribution(enrollments: DataFrame) -> DataFrame:
    """``course_id, grade, enrollments``: rows per course and grade as stored (null its own grade)."""
    return enrollments.groupBy("course_id", "grade").agg(F.count(F.lit(1)).alias("enrollments"))


def repeat_enrollments(enrollments: DataFrame) -> DataFrame:
    """``student_id, course_id, times, enrollment_ids``: pairs enrolled two or more times."""
    g = enrollments.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("times"), F.array_sort(F.collect_list("enrollment_id")).alias("enrollment_ids")
    )
    return g.filter(F.col("times") >= 2)


def courses_without_enrollments(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``course_id, name``: courses no enrollment points at."""
    return courses.select("course_id", "name").join(enrollments.select("course_id"), "course_id", "left_anti")


def students_without_enrollments(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``student_id, name``: students with no enrollment."""
    return students.select("student_id", "name").join(enrollments.select("student_id"), "student_id", "left_anti")


def cross_department_enrollments(
    enrollments: DataFrame, students: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """``department, same_name, other_name`` per student department name.

    The course names are looked up first, so that the enrollments move only
    once, to their students.
    """
    s = with_department_name(students.select("student_id", "department_id"), departments)
    rows = with_course_department(enrollments.select("student_id", "course_id"), courses, departments)
    rows = rows.withColumnRenamed("department", "course_department").join(s.select("student_id", "department"), "student_id")
    same = F.col("department").eqNullSafe(F.col("course_department"))
    return rows.groupBy("department").agg(
        F.count_if(same).alias("same_name"),
        F.count_if(~same).alias("other_name"),
    )


def monthly_enrollments_by_department(
    enrollments: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """``department, month, enrollments, students`` per course department name and month."""
    e = enrollments.select("course_id", "student_id", F.trunc("enrollment_date", "month").alias("month"))
    return (
        with_course_department(e, courses, departments)
        .groupBy("department", "month")
        .agg(F.count(F.lit(1)).alias("enrollments"), F.count_distinct("student_id").alias("students"))
    )


def instructor_reach(
    instructors: DataFrame, courses: DataFrame, departments: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """``instructor_id, courses, enrollments, students`` reached by department name.

    Courses, enrollments and distinct students are counted per department
    name, then each instructor picks up its name's counts: the instructor and
    course sides never pair up row by row.
    """
    c = with_department_name(courses.select("course_id", "department_id"), departments)
    course_counts = c.groupBy("department").agg(F.count(F.lit(1)).alias("courses"))
    e = with_course_department(enrollments.select("course_id", "student_id"), courses, departments)
    reach = e.groupBy("department").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_distinct("student_id").alias("students")
    )
    per_name = course_counts.join(reach, course_counts["department"].eqNullSafe(reach["department"]), "left").select(
        course_counts["department"].alias("__dept"), "courses", "enrollments", "students"
    )
    i = with_department_name(instructors.select("instructor_id", "department_id"), departments)
    out = i.join(per_name, i["department"].eqNullSafe(per_name["__dept"]), "left")
    return out.select("instructor_id", _zero("courses"), _zero("enrollments"), _zero("students"))


def student_credit_totals(students: DataFrame, enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """``student_id, enrollments, credits, courses`` for every student, zeros when none."""
    taken = in_even_tasks(enrollments.select("student_id", "course_id"), "student_id")
    per_pair = taken.groupBy("student_id", "course_id").agg(F.count(F.lit(1)).alias("n"))
    credited = per_pair.join(courses.select("course_id", "credits"), "course_id", "left")
    totals = credited.groupBy("student_id").agg(
        F.sum("n").cast("bigint").alias("enrollments"),
        F.coalesce(F.sum(F.col("n") * F.col("credits")), F.lit(0)).cast("bigint").alias("credits"),
        F.count(F.lit(1)).alias("courses"),
    )
    out = students.select("student_id").join(totals, "student_id", "left")
    return out.select("student_id", _zero("enrollments"), _zero("credits"), _zero("courses"))


def course_date_span(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``course_id, first_date, last_date, undated`` for every course."""
    spans = enrollments.groupBy("course_id").agg(
        F.min("enrollment_date").alias("first_date"),
        F.max("enrollment_date").alias("last_date"),
        F.count_if(F.col("enrollment_date").isNull()).alias("undated"),
    )
    out = courses.select("course_id").join(spans, "course_id", "left")
    return out.select("course_id", "first_date", "last_date", _zero("undated"))


def course_enrollment_sizes(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``course_id, enrollments, students`` for every course, zeros when none."""
    counts = enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_distinct("student_id").alias("students")
    )
    out = courses.select("course_id").join(counts, "course_id", "left")
    return out.select("course_id", _zero("enrollments"), _zero("students"))


def average_course_enrollment(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``average_enrollment`` over all courses (0 for courses without enrollments)."""
    sizes = course_sizes(courses, enrollments)
    return sizes.agg(F.avg("num_enrollments").cast("double").alias("average_enrollment"))


def dangling_department_references(
    departments: DataFrame, students: DataFrame, courses: DataFrame, instructors: DataFrame
) -> DataFrame:
    """``table_name, row_id, department_id``: non-null department ids that name no department."""
    ids = departments.select("department_id")
    parts = []
    for table, df, key in (
        ("students", students, "student_id"),
        ("courses", courses, "course_id"),
        ("instructors", instructors, "instructor_id"),
    ):
        rows = df.filter(F.col("department_id").isNotNull()).select(F.col(key).alias("row_id"), "department_id")
        parts.append(rows.join(ids, "department_id", "left_anti").select(F.lit(table).alias("table_name"), "row_id", "department_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def department_name_collisions(departments: DataFrame) -> DataFrame:
    """``name, department_ids``: names held by two or more departments, compared exactly."""
    g = departments.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.array_sort(F.collect_list("department_id")).alias("department_ids")
    )
    return g.filter(F.array_size("department_ids") >= 2)


def department_teaching_pairs(instructors: DataFrame, courses: DataFrame, departments: DataFrame) -> DataFrame:
    """``department, instructors, courses, pairs``: the size of the teaching association per name."""
    i = with_department_name(instructors.select("instructor_id", "department_id"), departments)
    c = with_department_name(courses.select("course_id", "department_id"), departments)
    ni = i.groupBy("department").agg(F.count(F.lit(1)).alias("instructors"))
    nc = c.groupBy(F.col("department").alias("__dept")).agg(F.count(F.lit(1)).alias("courses"))
    both = ni.join(nc, ni["department"].eqNullSafe(nc["__dept"]), "full_outer")
    return both.select(
        F.coalesce("department", "__dept").alias("department"),
        _zero("instructors"),
        _zero("courses"),
        (F.coalesce("instructors", F.lit(0)) * F.coalesce("courses", F.lit(0))).alias("pairs"),
    )


def courses_by_id_list(core_requirements: DataFrame, courses: DataFrame) -> DataFrame:
    """``program_id, course_id, name, credits``: the courses named in each program's list."""
    listed = core_lists(core_requirements)
    return listed.join(courses.select("course_id", "name", "credits"), "course_id").select(
        "program_id", "course_id", "name", "credits"
    )


def courses_of_instructor(
    instructors: DataFrame, courses: DataFrame, departments: DataFrame, enrollments: DataFrame, instructor_id: int
) -> DataFrame:
    """``_id, name, credit, num_enrollments``: the courses one instructor teaches."""
    me = instructors.filter(F.col("instructor_id") == F.lit(instructor_id))
    me = with_department_name(me.select("instructor_id", "department_id"), departments)
    c = with_department_name(courses.select("course_id", "name", "credits", "department_id"), departments)
    c = c.withColumnRenamed("department", "course_department")
    taught = associate_by_attribute(me, c, "department", "course_department")
    counts = enrollment_counts(enrollments.select("course_id"))
    out = taught.join(counts, "course_id", "left")
    return out.select(
        F.col("course_id").alias("_id"), "name", F.col("credits").alias("credit"), _zero("num_enrollments")
    )


def core_overlap_per_instructor(
    core_requirements: DataFrame, instructors: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """``program_id, instructor_id, covered, listed`` for every program and instructor.

    The result pairs every program with every instructor by definition; the
    program table is the replicated side and its size is checked first.
    """
    programs = core_requirements.select("program_id", F.array_size("course_ids").alias("listed"))
    every = with_parameters(instructors.select("instructor_id"), programs)
    covered = core_coverage(core_requirements, instructors, courses, departments)
    out = every.join(covered, ["program_id", "instructor_id"], "left")
    return out.select(
        "program_id", "instructor_id", F.coalesce("covered", F.lit(0)).cast("int").alias("covered"), F.col("listed").cast("int")
    )


def enrollment_dates_as_text(enrollments: DataFrame) -> DataFrame:
    """``enrollment_id, enrollment_date`` with the date as ISO text."""
    return enrollments.select("enrollment_id", date_to_iso("enrollment_date").alias("enrollment_date"))


def student_enrollment_positions(enrollments: DataFrame) -> DataFrame:
    """``student_id, position, course_id, grade``: each enrollment's place in its student's array.

    Positions are ranks by ``enrollment_id`` within the student, computed
    over range partitions so that a student with a very large share of all
    enrollments is numbered by many tasks, not one.
    """
    e = enrollments.select("enrollment_id", "student_id", "course_id", "grade")
    return position_within(e, "student_id", "enrollment_id").select("student_id", "position", "course_id", "grade")


def enrollments_of_student(student_docs: DataFrame, student_id: int) -> DataFrame:
    """``position, course_id, course_name, grade, enrollment_date`` of one student document.

    The test on ``_id`` is pushed by Catalyst through the document plan down to
    the students and enrollments scans, so only that student's rows are read.
    """
    one = student_docs.filter(F.col("_id") == F.lit(student_id))
    flat = one.select(F.posexplode("enrollments").alias("position", "e"))
    return flat.select(
        F.col("position").cast("int"),
        "e.course_id",
        "e.course_name",
        "e.grade",
        "e.enrollment_date",
    )


def names_over_sql(spark, student_docs: DataFrame) -> DataFrame:
    """The names of all students, by SQL over the Students collection registered as a view."""
    return sql_over_collections(spark, {"Students": student_docs}, "SELECT name FROM Students")


def course_companions(enrollments: DataFrame, course_id: int) -> DataFrame:
    """``course_id, shared``: for every other course, the distinct students it shares with one course.

    The course's students are found with a filter that reaches the scan, and
    the other enrollments are kept by a semi-join on those students; no pairs
    of courses are formed within a student. All enrollments of a student are in
    one task, which counts each course once for each student.
    """
    members = enrollments.filter(F.col("course_id") == F.lit(course_id)).select("student_id")
    others = enrollments.filter(F.col("course_id") != F.lit(course_id)).select("student_id", "course_id")
    shared = in_even_tasks(others, "student_id").join(members, "student_id", "left_semi")
    return shared.distinct().groupBy("course_id").agg(F.count("student_id").alias("shared"))
