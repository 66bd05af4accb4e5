"""Approximate aggregates, frequent courses and the stratified sample against exact answers."""

import duckdb
import pytest

from nestframe import jobs
from nestframe.plans import estimates as E
from tests.compare import duckdb_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return f"{data_root()}/{request.param}"


def test_approx_distinct_within_five_percent(spark, base):
    got = {r[0]: r[1] for r in jobs.approx_students_per_department(spark, base).collect()}
    exact = {r[0]: r[1] for r in jobs.students_per_department(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_rank_within_one_percent(spark, base):
    _, sizes = duckdb_rows(
        base,
        "SELECT count(e.enrollment_id) FROM courses c LEFT JOIN enrollments e ON e.course_id = c.course_id GROUP BY c.course_id",
    )
    counts = sorted(s[0] for s in sizes)
    n = len(counts)
    for q, value in jobs.approx_course_size_quantiles(spark, base).collect():
        ranks = [i for i, c in enumerate(counts) if c == value]
        assert ranks, value
        target = q * n
        assert min(abs(r - target) for r in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * n) + 1


def test_frequent_courses_bounds(spark, base):
    _, per_course = duckdb_rows(base, "SELECT course_id, count(*) FROM enrollments GROUP BY course_id")
    total = sum(c for _, c in per_course)
    truth = dict(per_course)
    got = dict((r[0], r[1]) for r in jobs.frequent_courses(spark, base).collect())
    for course, count in truth.items():
        if count >= 0.01 * total:
            assert course in got
        if count < 0.009 * total:
            assert course not in got
    for course, est in got.items():
        assert abs(est - truth[course]) <= 0.001 * total


def test_stratified_sample_counts_and_values(spark, base):
    sample = jobs.stratified_enrollment_sample(spark, base)
    rows = sample.collect()
    ids = [r["enrollment_id"] for r in rows]
    assert len(ids) == len(set(ids))
    _, per_course = duckdb_rows(base, "SELECT course_id, count(*) FROM enrollments GROUP BY course_id")
    got = {}
    for r in rows:
        got[r["course_id"]] = got.get(r["course_id"], 0) + 1
    assert got == {c: min(50, n) for c, n in per_course}
    con = duckdb.connect()
    original = {
        r[0]: r
        for r in con.execute(f"SELECT * FROM read_parquet('{base}/enrollments.parquet')").fetchall()
    }
    for r in rows:
        assert tuple(r) == original[r["enrollment_id"]]


def test_sample_is_stable_across_runs(spark, base):
    a = sorted(r[0] for r in jobs.stratified_enrollment_sample(spark, base).select("enrollment_id").collect())
    b = sorted(r[0] for r in jobs.stratified_enrollment_sample(spark, base).select("enrollment_id").collect())
    assert a == b


def test_sample_keeps_small_strata_whole(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)] + [(100 + i, 7) for i in range(200)], "k bigint, s bigint")
    got = E.stratified_sample(df, "s", 50, "k").groupBy("s").count().collect()
    assert {r[0]: r[1] for r in got} == {0: 4, 1: 3, 2: 3, 7: 50}
