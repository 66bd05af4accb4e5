"""Who enrolled when: students reached over spans of years, and students who came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestframe.plans.documents import with_department_name
from nestframe.plans.queries import with_course_department
from nestframe.sources.published import PublishedTable

SUMMARIES = T.StructType([T.StructField("department", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("students", T.BinaryType())])

# Sketches of 2^14 registers take 16 KB at most and have a standard error below one percent.
REGISTERS_LOG2 = 14


def _dated(enrollments: DataFrame) -> DataFrame:
    """Enrollments that have a date, with its year."""
    return enrollments.filter("enrollment_date is not null").withColumn("year", F.year("enrollment_date"))


def department_summaries(enrollments: DataFrame, courses: DataFrame, departments: DataFrame) -> DataFrame:
    """``department, year, students``: a sketch of the students per course department name and year."""
    rows = with_course_department(_dated(enrollments).select("course_id", "student_id", "year"), courses, departments)
    return rows.groupBy("department", "year").agg(F.hll_sketch_agg("student_id", REGISTERS_LOG2).alias("students"))


def add_summaries(stored: PublishedTable, summaries: DataFrame) -> None:
    """Merge a batch's summaries into the stored ones; a batch that is added again changes nothing."""
    if stored.parts():
        summaries = stored.read().unionByName(summaries)
    stored.publish(summaries.groupBy("department", "year").agg(F.hll_union_agg("students").alias("students")))


def reach_by_years(summaries: DataFrame) -> DataFrame:
    """``department, from_year, to_year, students`` for every span that begins and ends in a year with enrollments.

    Only summaries are read: from each first year on, they are merged year by year.
    """
    first = summaries.select(F.col("department").alias("__department"), F.col("year").alias("from_year"))
    spans = summaries.join(first, F.col("department").eqNullSafe(F.col("__department")) & (F.col("from_year") <= F.col("year")))
    so_far = Window.partitionBy("department", "from_year").orderBy("year")
    merged = spans.withColumn("students", F.hll_union_agg("students").over(so_far))
    # A merged sketch is estimated by its registers alone, a fresh one by the order of its rows as well.
    students = F.hll_sketch_estimate(F.hll_union("students", "students"))
    return merged.select("department", "from_year", F.col("year").alias("to_year"), students.alias("students"))


def student_retention(enrollments: DataFrame, students: DataFrame, departments: DataFrame) -> DataFrame:
    """``department, cohort, year, students, active``: how many of those who first enrolled in a year did so in later ones.

    Each student's years are gathered first, so that repeats count once and
    only one row per student meets the department names.
    """
    dated = _dated(enrollments)
    latest = dated.agg(F.max("year")).first()[0]
    years = dated.groupBy("student_id").agg(F.collect_set("year").alias("years"))
    people = with_department_name(students.select("student_id", "department_id").join(years, "student_id"), departments)
    cells = people.select("department", F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
    cells = cells.groupBy("department", "cohort", "year").agg(F.count("*").alias("active"))
    cohorts = cells.groupBy("department", "cohort").agg(F.map_from_entries(F.collect_list(F.struct("year", "active"))).alias("active"))
    rows = cohorts.withColumn("year", F.explode(F.sequence("cohort", F.lit(latest).cast("int"))))
    active = F.coalesce(F.try_element_at("active", F.col("year")), F.lit(0).cast("long"))
    return rows.select("department", "cohort", "year", F.try_element_at("active", F.col("cohort")).alias("students"), active.alias("active"))
