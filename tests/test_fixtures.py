"""The six queries and the document builders on the golden and edge fixtures."""

import pytest

from nestframe.plans import documents as D
from nestframe.plans import queries as Q
from tests.fixtures import core, edge, golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


@pytest.fixture(scope="module")
def e(spark):
    return edge(spark)


def _order(t):
    return [(x is not None, x) for x in t]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


def test_golden_students_in_course(g):
    got = rows(Q.students_in_course(g["enrollments"], g["students"], g["departments"], 1))
    assert got == [(1, "s1", "d1"), (54, "s54", "d4")]


def test_golden_instructor_average(g):
    got = Q.instructor_average_enrollment(g["instructors"], g["courses"], g["departments"], g["enrollments"], 1)
    assert rows(got) == [(2.0,)]


def test_golden_courses_in_department(g):
    got = rows(Q.courses_in_department(g["courses"], g["departments"], "d1"))
    assert [r[0] for r in got] == list(range(1, 11))
    assert [r[2] for r in got] == [3, 4, 4, 3, 3, 3, 4, 3, 4, 3]


def test_golden_students_per_department(g):
    got = dict(rows(Q.students_per_department(g["enrollments"], g["courses"], g["departments"])))
    assert got == {f"d{i}": {2: 20, 6: 18}.get(i, 19) for i in range(1, 11)}


def test_golden_core_coverage(spark, g):
    got = rows(Q.instructors_covering_core(core(spark, [[1, 2, 3]]), g["instructors"], g["courses"], g["departments"]))
    assert [r[1] for r in got] == [1, 2, 3, 4, 5, 51, 52, 53, 54, 55]


def test_golden_top_courses(g):
    got = [tuple(r) for r in Q.top_enrolled_courses(g["courses"], g["enrollments"], 10).collect()]
    assert [(r[0], r[2]) for r in got] == [(c, 3) for c in range(15, 100, 10)] + [(1, 2)]


def test_edge_student_documents(e):
    docs = D.student_documents(e["students"], e["departments"], e["enrollments"], e["courses"])
    got = {r["_id"]: r for r in docs.collect()}
    assert {k: v["department"] for k, v in got.items()} == {1: "Arts", 2: None, 3: "Bio"}
    assert {k: [x["course_id"] for x in v["enrollments"]] for k, v in got.items()} == {
        1: [10, 10, 30, 20],
        2: [10, 40],
        3: [],
    }
    second = got[1]["enrollments"][1]
    assert (second["grade"], second["enrollment_date"]) == (None, None)
    assert got[1]["enrollments"][0]["enrollment_date"] == "2024-09-01"


def test_edge_course_documents(e):
    docs = D.course_documents(e["courses"], e["departments"], e["enrollments"], e["instructors"])
    got = {r["_id"]: r for r in docs.collect()}
    assert {k: list(v["enrolled_students"]) for k, v in got.items()} == {
        10: [1, 1, 2], 11: [], 20: [1], 30: [1], 40: [2], 50: []
    }
    assert {k: list(v["instructors"]) for k, v in got.items()} == {
        10: ["i1", "i1"], 11: ["i1", "i1"], 20: ["i2"], 30: ["i2"], 40: [None], 50: []
    }


def test_edge_instructor_documents(e):
    docs = D.instructor_documents(e["instructors"], e["departments"], e["courses"])
    got = {r["_id"]: list(r["courses_taught"]) for r in docs.collect()}
    assert got == {1: [10, 11], 2: [20, 30], 3: [40], 4: [], 5: [10, 11]}


def test_edge_queries(spark, e):
    assert [r[0] for r in Q.students_in_course(e["enrollments"], e["students"], e["departments"], 10).collect()] in (
        [1, 1, 2], [1, 2, 1], [2, 1, 1]
    )
    avg = lambda i: rows(Q.instructor_average_enrollment(e["instructors"], e["courses"], e["departments"], e["enrollments"], i))
    assert avg(1) == [(1.5,)]
    assert avg(4) == [(None,)]
    assert avg(99) == []
    assert [r[0] for r in rows(Q.courses_in_department(e["courses"], e["departments"], "Bio"))] == [20, 30]
    assert dict(rows(Q.students_per_department(e["enrollments"], e["courses"], e["departments"]))) == {
        "Arts": 2, "Bio": 1, None: 1
    }
    lists = core(spark, [[10, 11], [10, 10], []])
    got = rows(Q.instructors_covering_core(lists, e["instructors"], e["courses"], e["departments"]))
    assert [(p, i) for p, i, _ in got] == [(1, 1), (1, 5), (3, 1), (3, 2), (3, 3), (3, 4), (3, 5)]
    top = [tuple(r) for r in Q.top_enrolled_courses(e["courses"], e["enrollments"], 3).collect()]
    assert [(r[0], r[2]) for r in top] == [(10, 3), (20, 1), (30, 1)]


def test_document_forms_agree_with_registry_forms(e):
    docs = D.build_collections(e["departments"], e["students"], e["courses"], e["instructors"], e["enrollments"])
    for cid in (10, 11, 40):
        assert sorted(r[0] for r in Q.students_in_course_from_documents(docs["Students"], cid).collect()) == sorted(
            r[0] for r in Q.students_in_course(e["enrollments"], e["students"], e["departments"], cid).collect()
        )
    for iid in (1, 2, 4):
        assert rows(Q.instructor_average_enrollment_from_documents(docs["Instructors"], docs["Courses"], iid)) == rows(
            Q.instructor_average_enrollment(e["instructors"], e["courses"], e["departments"], e["enrollments"], iid)
        )
    assert rows(Q.students_per_department_from_documents(docs["Courses"])) == rows(
        Q.students_per_department(e["enrollments"], e["courses"], e["departments"])
    )
    assert rows(Q.top_courses_from_documents(docs["Courses"], 3)) == rows(
        Q.top_enrolled_courses(e["courses"], e["enrollments"], 3)
    )
    assert rows(Q.courses_in_department_from_documents(docs["Courses"], "Bio")) == rows(
        Q.courses_in_department(e["courses"], e["departments"], "Bio")
    )
    assert [r[0] for r in rows(Q.instructors_covering_courses_from_documents(docs["Instructors"], [10, 11]))] == [1, 5]
    assert rows(Q.instructors_covering_courses_from_documents(docs["Instructors"], [10, 10])) == []
    assert len(rows(Q.instructors_covering_courses_from_documents(docs["Instructors"], []))) == 5


def test_missing_course_fails_the_documents(spark, e):
    from datetime import date

    from tests.fixtures import ENROLLMENTS

    bad = e["enrollments"].unionByName(spark.createDataFrame([(7, 1, 999, "A", date(2025, 1, 1))], ENROLLMENTS))
    with pytest.raises(Exception, match="no parent row"):
        D.enrollment_documents(bad, e["students"], e["courses"]).collect()
    with pytest.raises(Exception, match="no parent row"):
        D.student_documents(e["students"], e["departments"], bad, e["courses"]).collect()


def test_strict_embedding_fails_on_orphan_children(spark, e):
    from pyspark.sql import functions as F

    from nestframe.operators.nesting import embed_values

    parents = e["students"].select("student_id")
    ok = embed_values(parents, e["enrollments"], "student_id", "student_id", F.col("course_id"), "enrollment_id", "c", strict=True)
    assert ok.filter("student_id = 1").first()["c"] == [10, 10, 30, 20]
    orphans = e["enrollments"].withColumn("student_id", F.lit(42).cast("bigint"))
    with pytest.raises(Exception, match="missing student_id"):
        embed_values(parents, orphans, "student_id", "student_id", F.col("course_id"), "enrollment_id", "c", strict=True).collect()
