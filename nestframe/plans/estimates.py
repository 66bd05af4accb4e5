"""Approximate aggregates and sampling for large registries.

* Distinct students per department name with HyperLogLog++ sketches, merged
  across partitions: memory per group is fixed, whatever the group's size.
* Quartiles of course sizes with Greenwald-Khanna summaries
  (``percentile_approx``).
* Frequent courses: exact counts in one pass with map-side partial
  aggregation, compared with the total computed in the same pass.
* A stratified sample with a fixed number of rows per course, chosen by a
  seeded hash so that a retried task picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.plans.queries import course_sizes, with_course_department

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75, 0.99)


def approx_students_per_department(
    enrollments: DataFrame, courses: DataFrame, departments: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """``department, total_students``: approximate distinct students per course department name."""
    e = with_course_department(enrollments.select("course_id", "student_id"), courses, departments)
    return e.groupBy("department").agg(F.approx_count_distinct("student_id", rsd).alias("total_students"))


def approx_course_size_quantiles(
    courses: DataFrame, enrollments: DataFrame, quantiles=QUARTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``q, value``: approximate quantiles of enrollments per course, courses without any counting 0."""
    sizes = course_sizes(courses, enrollments)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = sizes.agg(F.percentile_approx("num_enrollments", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        qs[F.col("i")].alias("q"), F.col("value").cast("bigint")
    )


def frequent_courses(enrollments: DataFrame, support: float = 0.01) -> DataFrame:
    """``course_id, enrollments``: courses holding at least ``support`` of all enrollments.

    Per-course counts are combined map-side, so the shuffle carries one row
    per course and partition. The total is a scalar subquery, which Parquet
    answers from its footers.
    """
    counts = enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments"))
    total = enrollments.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("enrollments") >= F.lit(support) * total)


def stratified_sample(df: DataFrame, stratum: str, per_stratum: int, key: str, seed: int = 17) -> DataFrame:
    """Up to ``per_stratum`` rows of each stratum, each row equally likely.

    Rows are ranked within their stratum by a seeded hash of the row key and
    the first ``per_stratum`` kept. Spark applies the rank limit inside each
    map task before the shuffle, so a huge stratum sends at most
    ``per_stratum`` rows per task instead of all of its rows.
    """
    w = Window.partitionBy(stratum).orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))
    ranked = df.withColumn("__rank", F.row_number().over(w))
    return ranked.filter(F.col("__rank") <= per_stratum).drop("__rank")
