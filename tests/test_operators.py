"""Operators no job exercises on its own: CSV files, typed integrity checks, reference resolution, caching."""

import tempfile
from datetime import date

from pyspark.sql import functions as F

from nestframe.operators import integrity as C
from nestframe.operators.nesting import collect_in_pieces, embed_values
from nestframe.operators.relate import lookup_required, resolve_references, with_parameters
from nestframe.sources.cache import cached
from nestframe.specs import ENROLLMENTS, STUDENTS


# File contents below are made up for the tests, some deliberately malformed.
def _write(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)


def test_coerce_types_flags_values_that_do_not_convert(spark):
    text = spark.createDataFrame(
        [("1", "1", "1", "A", "02-03-2025"), ("x", "1.5", "", "B", "31-02-2025"), ("9", None, "-3", "C", None)],
        "enrollment_id string, student_id string, course_id string, grade string, enrollment_date string",
    )
    out = {r["grade"]: r for r in C.coerce_types(text, ENROLLMENTS).collect()}
    assert out["A"]["enrollment_date"] == date(2025, 3, 2) and out["A"]["violations"] == []
    assert [v["column_name"] for v in out["B"]["violations"]] == ["enrollment_id", "student_id", "course_id", "enrollment_date"]
    assert out["C"]["course_id"] == -3 and out["C"]["student_id"] is None and out["C"]["violations"] == []


def test_length_key_and_reference_checks(spark):
    students = spark.createDataFrame(
        [(1, "a" * 100 + "  ", 1, None), (2, "b" * 101, 1, None), (2, "c", 1, None), (None, "d", 1, None)],
        "student_id bigint, name string, department_id bigint, email string",
    )
    long = C.check_lengths(students, STUDENTS).collect()
    assert [(r["column_name"], r["row_key"]) for r in long] == [("name", "2")]
    existing = spark.createDataFrame([(1,)], "student_id bigint")
    keys = sorted((r["row_key"] or "") for r in C.check_primary_key(students, STUDENTS, existing).collect())
    assert keys == ["", "1", "2", "2"]
    enr = spark.createDataFrame([(10, 1, 5), (11, 7, 5), (12, None, 5)], "enrollment_id bigint, student_id bigint, course_id bigint")
    missing = C.check_foreign_key(enr, ENROLLMENTS, "student_id", students, "student_id").collect()
    assert [(r["row_key"], r["value"], r["rule"]) for r in missing] == [("11", "7", "reference")]


def test_resolve_references_and_parameters(spark):
    owners = spark.createDataFrame([(1, [10, 20, 20]), (2, [])], "_id bigint, refs array<bigint>")
    targets = spark.createDataFrame([(10, "x"), (20, "y"), (30, "z")], "_id bigint, name string")
    assert sorted(r[0] for r in resolve_references(owners, "refs", targets).collect()) == [10, 20]
    params = spark.createDataFrame([(5,)], "k int")
    assert with_parameters(targets, params).filter(F.col("k") == 5).count() == 3


def test_required_lookup_and_ordered_values(spark):
    parent = spark.createDataFrame([(1,), (2,)], "p bigint")
    child = spark.createDataFrame([(3, 1, None), (1, 1, "a"), (2, 1, "a")], "o bigint, p bigint, v string")
    got = {r["p"]: r["vs"] for r in embed_values(parent, child, "p", "p", F.col("v"), "o", "vs").collect()}
    assert got == {1: ["a", "a", None], 2: []}
    dim = spark.createDataFrame([(1, "one")], "p bigint, label string")
    ok = lookup_required(parent.filter("p = 1"), dim, "p", ["label"]).collect()
    assert ok[0]["label"] == "one"
    import pytest

    with pytest.raises(Exception, match="no parent row"):
        lookup_required(parent, dim, "p", ["label"]).collect()


def test_cached_results_are_unchanged(spark):
    df = spark.range(100).withColumn("m", F.col("id") % 7)
    plain = sorted(tuple(r) for r in df.groupBy("m").count().collect())
    with cached(df) as d:
        assert d.is_cached
        assert sorted(tuple(r) for r in d.groupBy("m").count().collect()) == plain
    assert not df.is_cached


def test_positions_when_one_group_dominates(spark):
    from nestframe.operators.ranking import position_within

    # One key holds most rows, so it is cut into many pieces.
    rows = [(1, i) for i in range(0, 3000, 3)] + [(k, 10_000 + k) for k in range(2, 40)] + [(5, 7), (5, 2), (None, 4), (None, 1)]
    df = spark.createDataFrame(rows, "k bigint, o bigint")
    got = position_within(df, "k", "o", chunk=100).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["k"], []).append((r["o"], r["position"]))
    for k, pairs in by_key.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs))), k
    assert len(got) == len(rows)


def test_max_before_matches_a_scan(spark):
    from nestframe.operators.ranking import max_before

    rows = [(1, t, v) for t, v in [(5, 10), (1, 30), (9, 20), (5, 40), (2, 5), (30, 1), (31, 50)]] + [(2, 3, 7), (None, 1, 2), (None, 2, 1)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    got = {(r["k"], r["t"], r["v"]): r["m"] for r in max_before(df, "k", "t", "v", "m", chunk=4).collect()}
    for k, t, v in rows:
        earlier = [w for kk, tt, w in rows if kk == k and tt < t]
        assert got[(k, t, v)] == (max(earlier) if earlier else None)


def test_key_ranges_read_every_row_once(spark):
    import random

    from nestframe.sources.jdbc import key_ranges, ranged_read

    keys = [None, -5, 0, 1, 2, 3, 10, 11, 99, 100, 101, 10**12]
    table = spark.createDataFrame([(k, f"r{i}") for i, k in enumerate(keys)], "k bigint, v string")
    rng = random.Random(3)
    for lower, upper, parts in [(0, 100, 4), (50, 51, 8), (10, 5, 3), (-100, 10**13, 7)] + [
        (rng.randint(-50, 50), rng.randint(-50, 150), rng.randint(1, 9)) for _ in range(6)
    ]:
        got = sorted((r["v"] for r in ranged_read(table, "k", lower, upper, parts).collect()))
        assert got == sorted(f"r{i}" for i in range(len(keys))), (lower, upper, parts)
        assert len(key_ranges("k", lower, upper, parts)) <= max(parts, 1)


def test_element_limit_raises_instead_of_truncating(spark):
    import pytest

    parent = spark.createDataFrame([(1,), (2,)], "p bigint")
    child = spark.createDataFrame([(i, 1, i) for i in range(5)] + [(9, 2, 9)], "o bigint, p bigint, v bigint")
    ok = embed_values(parent, child, "p", "p", F.col("v"), "o", "vs", max_elements=5)
    assert {r["p"]: len(r["vs"]) for r in ok.collect()} == {1: 5, 2: 1}
    with pytest.raises(Exception, match="more than 4 elements"):
        embed_values(parent, child, "p", "p", F.col("v"), "o", "vs", max_elements=4).collect()


def test_layout_tells_empty_from_null(spark, tmp_path):
    from nestframe.sources.layout import partitioned_collection, read_partition

    rows = spark.createDataFrame([(1, ""), (2, None), (3, "null"), (4, "a/b")], "_id int, department string")
    partitioned_collection(rows, f"{tmp_path}/rows", "department")
    for key, value in ((1, ""), (2, None), (3, "null"), (4, "a/b")):
        assert [row._id for row in read_partition(spark, f"{tmp_path}/rows", rows.schema, "department", value).collect()] == [key]


def test_components_of_a_long_chain(spark):
    from nestframe.operators.graph import connected_components

    members = spark.range(1000).select(F.col("id").alias("student"))
    edges = members.withColumn("course", F.col("student")).unionByName(members.withColumn("course", F.col("student") + 1))
    found = connected_components(members, edges, "student", "course", max_rounds=14)
    assert found.filter("component_id != 0").isEmpty() and found.count() == 1000


def test_values_of_one_key_span_many_pieces(spark):
    rows = [(1 if k % 3 else 2, k, None if k % 7 == 0 else k * 2) for k in range(-20, 200)]
    child = spark.createDataFrame(rows, "p bigint, o bigint, v bigint").repartition(5)
    got = {r["p"]: r["vs"] for r in collect_in_pieces(child, "p", "o", F.col("v"), "vs", width=10).collect()}
    assert got == {p: [v for own, _, v in rows if own == p] for p in (1, 2)}
