"""The migration job: five registry tables in, five document collections out.

References are checked across the whole enrollments table before anything is
written, and every target collection must be absent unless overwriting is
requested, so a failed run leaves no half-written store behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestframe.plans.documents import COLLECTIONS, build_collections
from nestframe.sources.collections import Store, collection_exists, collection_scan, collection_write

COUNT_SCHEMA = T.StructType([T.StructField("collection", T.StringType()), T.StructField("documents", T.LongType())])


class MissingReference(ValueError):
    """An enrollment names a student or course that has no row."""


def check_enrollment_references(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> None:
    """Raise ``MissingReference`` when an enrollment's student or course has no row (null included).

    One pass over the enrollments: both lookups are left joins and any row
    missing either parent is a violation.
    """
    s = students.select("student_id", F.lit(True).alias("__s"))
    c = courses.select("course_id", F.lit(True).alias("__c"))
    checked = enrollments.select("student_id", "course_id").join(s, "student_id", "left").join(c, "course_id", "left")
    missing = checked.filter(F.col("__s").isNull() | F.col("__c").isNull())
    first = missing.select("student_id", "course_id", "__s").first()
    if first is not None:
        column = "student_id" if first["__s"] is None else "course_id"
        raise MissingReference(f"enrollments.{column} references a missing row")


def migrate(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    store: Store,
    overwrite: bool = False,
) -> DataFrame:
    """Build and write the five collections; returns ``collection, documents`` as read back."""
    check_enrollment_references(tables["enrollments"], tables["students"], tables["courses"])
    if not overwrite:
        present = [n for n in COLLECTIONS if collection_exists(spark, store, n)]
        if present:
            raise FileExistsError(f"collections already exist: {', '.join(present)}")
    docs = build_collections(
        tables["departments"], tables["students"], tables["courses"], tables["instructors"], tables["enrollments"]
    )

    def write_and_count(name: str) -> tuple[str, int]:
        collection_write(docs[name], store, name, overwrite=overwrite)
        return name, collection_scan(spark, store, name, docs[name].schema).count()

    # The five writes are independent jobs; submitting them together lets
    # the scheduler fill the cluster with all of them at once.
    with ThreadPoolExecutor(max_workers=len(COLLECTIONS)) as pool:
        counts = list(pool.map(write_and_count, COLLECTIONS))
    return spark.createDataFrame(counts, COUNT_SCHEMA)
