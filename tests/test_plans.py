"""Plan shape: filters reach the scans, no Python evaluation, no Cartesian products, top-k without a full sort."""

import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.sources.layout import write_key_table
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/sf0.001"


PLANNED = [
    "students_in_course",
    "instructor_average_enrollment",
    "courses_in_department",
    "students_per_department",
    "top_enrolled_courses",
    "student_documents",
    "course_documents",
    "instructor_documents",
    "enrollment_documents",
    "cross_department_enrollments",
    "monthly_enrollments_by_department",
    "instructor_reach",
    "intake_violation_report",
    "late_arriving_changes",
    "out_of_order_changes",
]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, base, name):
    text = plan_text(getattr(jobs, name)(spark, base))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text, marker


def test_course_filter_reaches_enrollments_scan(spark, base):
    text = plan_text(jobs.students_in_course(spark, base))
    assert "EqualTo(course_id,30000000001)" in text.split("enrollments.parquet")[1].split("ReadSchema")[0]


def test_student_filter_reaches_through_documents(spark, base):
    text = plan_text(jobs.enrollments_of_student(spark, base))
    assert "EqualTo(student_id,20000000001)" in text
    scans = [line for line in text.splitlines() if "enrollments.parquet" in line]
    assert scans and all("EqualTo(student_id,20000000001)" in line for line in scans)


def test_top_k_is_not_a_full_sort(spark, base):
    text = plan_text(jobs.top_enrolled_courses(spark, base))
    assert "TakeOrderedAndProject" in text


def test_department_split_is_pruned(spark, base):
    df = jobs.department_partitioned_courses(spark, base)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(folder_key" in text


def test_fact_table_is_not_broadcast(spark):
    text = plan_text(jobs.students_per_department(spark, f"{data_root()}/sf0.1"))
    broadcast_inputs = text.split("BroadcastExchange")[1:]
    assert all("enrollments.parquet" not in part.split("Exchange")[0] for part in broadcast_inputs)


def test_extract_reads_its_table_once(spark, base):
    assert plan_text(jobs.relational_partitioned_extract(spark, base)).count("FileScan") == 1


def test_lookup_of_scattered_ids_skips_most_files(spark, tmp_path):
    pairs = spark.range(400_000).selectExpr("pmod(xxhash64(id), 1000) as key", "id * 7 as _id")
    write_key_table(pairs, f"{tmp_path}/index", partitions=40)
    ids = [7 * 40_009 * k for k in range(9)] + [5]
    found = spark.read.parquet(f"{tmp_path}/index").filter(F.col("_id").isin(ids))
    assert sorted(row["_id"] for row in found.collect()) == ids[:9]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 150_000
