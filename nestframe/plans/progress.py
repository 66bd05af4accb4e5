"""What students have achieved: transcripts and progress through core lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.operators.nesting import embed_children

PASSED = ("A", "B", "C", "D")
POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}


def letter(grade: Column) -> Column:
    """The grade without surrounding blanks and in upper case, if it counts; null otherwise."""
    clean = F.upper(F.trim(grade))
    return F.when(clean.isin(list(POINTS)), clean)


def student_transcripts(students: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``_id, name, courses, credits_earned, grade_average``: one document for every student.

    Each course appears once, with its number of attempts and the grade of the
    latest graded one; a retake without a grade replaces none. Failed courses
    earn no credits but count in the average, which credits weight.
    """
    graded = F.when(letter(F.col("grade")).isNotNull(), F.struct("enrollment_id", letter(F.col("grade")).alias("grade")))
    taken = enrollments.groupBy("student_id", "course_id").agg(F.count("*").alias("attempts"), F.max(graded).alias("last"))
    names = courses.select("course_id", F.col("name").alias("course_name"), "credits")
    elements = taken.join(names, "course_id", "left").withColumn("grade", F.col("last.grade"))
    fields = {name: F.col(name) for name in ("course_id", "course_name", "credits", "attempts", "grade")}
    documents = embed_children(students.select("student_id", "name"), elements, "student_id", "student_id", fields, "course_id", "courses")

    def total(value) -> Column:
        return F.aggregate("courses", F.lit(0).cast("long"), lambda sum_, course: sum_ + F.coalesce(value(course), F.lit(0)))

    points = F.create_map(*[F.lit(part) for pair in POINTS.items() for part in pair])
    weights = total(lambda course: F.when(course.grade.isNotNull(), course.credits))
    earned = total(lambda course: F.when(course.grade.isin(*PASSED), course.credits))
    weighted = total(lambda course: F.when(course.grade.isNotNull(), course.credits * F.try_element_at(points, course.grade)))
    average = F.when(weights != 0, weighted / weights)
    return documents.select(F.col("student_id").alias("_id"), "name", "courses", earned.alias("credits_earned"), average.alias("grade_average"))


def program_progress(core_requirements: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``program_id, student_id, passed, missing, complete`` for students who passed any course of a program's core list.

    A list counts each course once. A pass stays one whatever follows it.
    """
    wanted = F.array_compact(F.array_distinct("course_ids"))
    programs = core_requirements.select("program_id", wanted.alias("wanted"))
    passes = enrollments.filter(letter(F.col("grade")).isin(*PASSED)).select("student_id", "course_id")
    # At most as many courses as the list has, however often a student has passed them.
    passed = passes.join(programs.select("program_id", F.explode("wanted").alias("course_id")), "course_id").groupBy("program_id", "student_id")
    passed = passed.agg(F.collect_set("course_id").alias("done")).join(programs, "program_id")
    missing = F.array_sort(F.array_except("wanted", "done"))
    return passed.select("program_id", "student_id", F.size("done").alias("passed"), missing.alias("missing"), (F.size(missing) == 0).alias("complete"))
