"""Transcripts, progress, history, the report from documents, the audit and published tables, with rows worked out by hand."""

from datetime import date, datetime

import pytest

from nestframe import jobs
from nestframe.plans import progress as P
from nestframe.plans import queries as Q
from nestframe.plans.documents import build_collections
from tests.fixtures import COURSES, ENROLLMENTS, STUDENTS, core, edge, golden

CHANGES = f"change_id bigint, op string, {ENROLLMENTS}, changed_at timestamp_ntz, arrived_at timestamp_ntz"


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up grades: a failed retake, an ungraded one, blanks and lower case, a course without credits."""
    rows = [
        (1, 1, 10, " b", None), (2, 1, 10, "F", None), (3, 1, 10, None, None), (4, 1, 20, "a ", None), (5, 1, 30, "W", None),
        (6, 2, 30, "C", None), (7, 3, 40, None, None),
    ]
    return spark.createDataFrame(rows, ENROLLMENTS)


def test_transcripts(spark, graded):
    students = spark.createDataFrame([(k, f"s{k}", None, None) for k in range(1, 5)], STUDENTS)
    courses = spark.createDataFrame([(10, "c10", 1, 3), (20, "c20", 1, 1), (30, "c30", 1, None), (40, None, 1, 2)], COURSES)
    found = {row["_id"]: row for row in P.student_transcripts(students, courses, graded).collect()}
    assert [tuple(course) for course in found[1].courses] == [(10, "c10", 3, 3, "F"), (20, "c20", 1, 1, "A"), (30, "c30", None, 1, None)]
    assert {k: (row.name, len(row.courses), row.credits_earned, row.grade_average) for k, row in found.items()} == {
        1: ("s1", 3, 1, 1.0), 2: ("s2", 1, 0, None), 3: ("s3", 1, 0, None), 4: ("s4", 0, 0, None)
    }


def test_progress_through_core_lists(spark, graded):
    programs = core(spark, [[10, 20, 10], [30, 99, None, 20], [], [40]])
    assert sorted(map(tuple, P.program_progress(programs, graded).collect())) == [(1, 1, 2, [], True), (2, 1, 1, [30, 99], False), (2, 2, 1, [20, 99], False)]


def changes(spark):
    at = [datetime(2026, 9, day) for day in range(1, 10)]
    return spark.createDataFrame(
        [
            (4, "delete", 1, None, None, None, None, at[4], at[4]),
            (2, "update", 1, 1, 10, "B", None, at[2], at[8]),
            (2, "update", 1, 1, 10, "B", None, at[2], at[8]),
            (5, "insert", 1, 2, 20, None, date(2026, 9, 5), at[5], at[5]),
            (3, "insert", 9, 3, 30, None, None, at[3], at[3]),
            (6, "delete", 8, None, None, None, None, at[6], at[6]),
        ],
        CHANGES,
    )


def test_report_from_documents(spark):
    tables = golden(spark)
    documents = build_collections(**tables)
    report = Q.report_from_documents(documents["Students"], documents["Courses"], documents["Instructors"], core(spark, [[1, 2, 3], [1, 1], []]), 1, 1, "d1", 3)
    found = {}
    for query, *answer in report.collect():
        found.setdefault(query, []).append(tuple(answer))
    assert sorted(found["students_in_course"]) == [(None, 1, "s1", "d1", None), (None, 54, "s54", "d4", None)]
    assert found["instructor_average_enrollment"] == [(None, None, None, None, 2.0)]
    assert sorted(row[1] for row in found["courses_in_department"]) == list(range(1, 11))
    assert {row[3]: row[4] for row in found["students_per_department"]} == {f"d{k}": {2: 20, 6: 18}.get(k, 19) for k in range(1, 11)}
    covering = sorted(row[:2] for row in found["instructors_covering_core"])
    assert covering == [(1, k) for k in (1, 2, 3, 4, 5, 51, 52, 53, 54, 55)] + [(3, k) for k in range(1, 101)]
    assert sorted(row[1:] for row in found["top_enrolled_courses"]) == [(k, f"c{k}", None, 3.0) for k in (15, 25, 35)]


def test_stale_documents(spark, tmp_path):
    at = datetime(2026, 9, 1)
    # Enrollment 1 changes and changes back, 3 gets a grade, 4 moves to an unknown course, 6 goes, 7 comes.
    feed = [
        (1, "update", 1, 1, 10, "B", date(2024, 9, 1)), (2, "update", 1, 1, 10, "A", date(2024, 9, 1)), (3, "update", 3, 2, 10, "C", date(2024, 9, 13)),
        (4, "update", 4, 2, 99, "C", date(2025, 1, 2)), (5, "delete", 6, None, None, None, None), (6, "insert", 7, 3, 50, None, None),
    ]
    tables = edge(spark) | {"enrollment_changes": spark.createDataFrame([(*row, at, at) for row in feed], CHANGES)}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(map(tuple, jobs.stale_documents(spark, str(tmp_path)).collect())) == [
        ("Courses", 20, "changed"), ("Courses", 40, "changed"), ("Courses", 50, "changed"),
        ("Enrollments", 3, "changed"), ("Enrollments", 4, "changed"), ("Enrollments", 6, "extra"), ("Enrollments", 7, "missing"),
        ("Students", 1, "changed"), ("Students", 2, "changed"), ("Students", 3, "changed"),
    ]
