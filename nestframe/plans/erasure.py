"""Removing the names and emails of students who have long been inactive.

The registry's students table and the Students and Enrollments collections are
published tables. Each is written anew without the erased values, if it still
holds any, so a run that was interrupted is finished by the next one, and one
that finds nothing left writes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.sources.published import PublishedTable

# For each stored table: the column with the student's id, and the personal columns.
PERSONAL = {"students": ("student_id", ("name", "email")), "Students": ("_id", ("name",)), "Enrollments": ("student_id", ("student_name",))}


def inactive_students(enrollments: DataFrame, cutoff: date) -> DataFrame:
    """``student_id, last_enrollment, documents`` of students whose enrollments are all dated before ``cutoff``.

    ``documents`` counts their Students document and one for each enrollment.
    """
    by_student = enrollments.groupBy("student_id").agg(
        F.max("enrollment_date").alias("last_enrollment"), (F.count("*") + 1).alias("documents"), F.count("enrollment_date").alias("__dated")
    )
    return by_student.filter((F.col("last_enrollment") < F.lit(cutoff)) & (F.col("__dated") + 1 == F.col("documents"))).drop("__dated")


def _holds_any(columns: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.col(column).cast("string") for column in columns]).isNotNull()


def left_behind(rows: DataFrame, name: str, inactive: DataFrame) -> DataFrame:
    """The rows of stored table ``name`` that still hold personal data of ``inactive`` students."""
    key, columns = PERSONAL[name]
    return rows.filter(_holds_any(columns)).join(inactive.select(F.col("student_id").alias(key)), key, "left_semi")


def erase(stored: dict[str, PublishedTable], inactive: DataFrame) -> None:
    """Publish the stored tables without the personal data of ``inactive`` students, and check what was written.

    Earlier versions stay until their owner deletes them; ``superseded()`` of each table lists their folders.
    """
    for name, table in stored.items():
        rows = table.read()
        if left_behind(rows, name, inactive).isEmpty():
            continue
        key, columns = PERSONAL[name]
        marked = rows.join(inactive.select(F.col("student_id").alias(key), F.lit(True).alias("__inactive")), key, "left")
        table.publish(marked.withColumns({column: F.when(F.col("__inactive").isNull(), F.col(column)) for column in columns}))
        if not left_behind(table.read(), name, inactive).isEmpty():
            raise RuntimeError(f"{name} still holds personal data of inactive students")
