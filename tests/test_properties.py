"""Properties that hold for any registry: counts, array sizes, and results unchanged by layout or caching."""

import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.plans import documents as D
from nestframe.plans import queries as Q
from nestframe.sources.cache import cached
from nestframe.sources.tables import Registry
from tests.compare import normalize
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def registry(spark, request):
    return Registry(spark, f"{data_root()}/{request.param}")


def test_one_document_per_row_and_arrays_add_up(registry):
    r = registry
    docs = D.build_collections(r.departments, r.students, r.courses, r.instructors, r.enrollments)
    for name, table in (("Departments", r.departments), ("Students", r.students), ("Courses", r.courses),
                        ("Instructors", r.instructors), ("Enrollments", r.enrollments)):
        assert docs[name].count() == table.count(), name
    n = r.enrollments.count()
    assert docs["Students"].agg(F.sum(F.array_size("enrollments"))).first()[0] == n
    assert docs["Courses"].agg(F.sum(F.array_size("enrolled_students"))).first()[0] == n
    assert docs["Students"].filter(F.col("enrollments").isNull()).count() == 0
    assert docs["Courses"].filter(F.col("instructors").isNull() | F.col("enrolled_students").isNull()).count() == 0


def test_arrays_follow_child_key_order(registry):
    r = registry
    docs = D.student_documents(r.students, r.departments, r.enrollments, r.courses)
    flat = docs.select("_id", F.posexplode("enrollments").alias("pos", "e"))
    mine = r.enrollments.select(F.col("student_id").alias("_id"), "enrollment_id", "course_id")
    from pyspark.sql import Window

    ranked = mine.withColumn("pos", F.row_number().over(Window.partitionBy("_id").orderBy("enrollment_id")) - 1)
    joined = flat.join(ranked, ["_id", "pos"])
    assert joined.filter(F.col("e.course_id") != F.col("course_id")).count() == 0
    assert joined.count() == r.enrollments.count()


def test_results_do_not_depend_on_partitioning_or_caching(spark, registry):
    r = registry
    plain = normalize(Q.students_per_department(r.enrollments, r.courses, r.departments).collect())
    shuffled = r.enrollments.repartition(7, "student_id")
    assert normalize(Q.students_per_department(shuffled, r.courses, r.departments).collect()) == plain
    with cached(r.enrollments.repartition(3)) as kept:
        assert normalize(Q.students_per_department(kept, r.courses, r.departments).collect()) == plain
        assert normalize(Q.top_enrolled_courses(r.courses, kept).collect()) == normalize(
            Q.top_enrolled_courses(r.courses, r.enrollments).collect()
        )


def test_partitioned_layout_reads_the_same_rows(spark, registry):
    got = normalize(jobs.department_partitioned_courses(spark, registry.base).collect())
    assert got == normalize(jobs.courses_in_department(spark, registry.base).collect())


def test_member_index_finds_the_same_students(spark, registry):
    index = jobs.course_member_index(spark, registry.base)
    key = 30000000001
    via_index = sorted(r[0] for r in index.filter(F.col("key") == key).select("_id").collect())
    direct = sorted(r[0] for r in jobs.students_in_course(spark, registry.base).select("student_id").collect())
    assert via_index == direct


def test_key_table_from_documents_equals_the_registry_pairs(spark, registry):
    from nestframe.sources.layout import array_key_table

    r = registry
    docs = D.student_documents(r.students, r.departments, r.enrollments, r.courses)
    from_docs = array_key_table(docs, "enrollments.course_id")
    assert normalize(from_docs.collect()) == normalize(jobs.course_member_index(spark, r.base).collect())


def test_change_feed_results_ignore_the_session_time_zone(spark, registry):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    names = ("late_arriving_changes", "out_of_order_changes", "monthly_enrollments_by_department")
    results = {}
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set(key, zone)
            results[zone] = [normalize(getattr(jobs, n)(spark, registry.base).collect()) for n in names]
    finally:
        spark.conf.set(key, before)
    assert results["UTC"] == results["America/New_York"] == results["Australia/Lord_Howe"]
