"""Rows of the analytical jobs over the small edge tables, worked out by hand."""

from datetime import date, datetime

import pytest

from nestframe import jobs
from tests.compare import normalize
from tests.fixtures import ENROLLMENTS, core, edge

SEPTEMBER, JANUARY, FIRST, SECOND = "2024-09-01", "2025-01-02", "2025-02-01", "2025-02-02"
ADA = [(10, "c10", "A", SEPTEMBER), (10, "c10", None, None), (30, "c30", "A", FIRST), (20, "c20", "B", SECOND)]
MIDNIGHT, LATE = datetime(2026, 9, 1), datetime(2026, 9, 1, 3, 0, 0, 500_000)

EXPECTED = {
    "average_course_enrollment": [(1.0,)],
    "core_overlap_per_instructor": [
        *[(1, instructor, covered, 3) for instructor, covered in ((1, 1), (2, 1), (3, 0), (4, 0), (5, 1))],
        *[(2, instructor, int(instructor == 3), 1) for instructor in range(1, 6)],
        *[(3, instructor, 0, 0) for instructor in range(1, 6)],
    ],
    "course_companions": [(20, 1), (30, 1), (40, 1)],
    "course_date_span": [
        (10, date(2024, 9, 1), date(2024, 9, 13), 1), (11, None, None, 0), (20, date(2025, 2, 2), date(2025, 2, 2), 0),
        (30, date(2025, 2, 1), date(2025, 2, 1), 0), (40, date(2025, 1, 2), date(2025, 1, 2), 0), (50, None, None, 0),
    ],
    "course_enrollment_sizes": [(10, 3, 2), (11, 0, 0), (20, 1, 1), (30, 1, 1), (40, 1, 1), (50, 0, 0)],
    "course_grade_distribution": [(10, "A", 1), (10, "B", 1), (10, None, 1), (20, "B", 1), (30, "A", 1), (40, "C", 1)],
    "courses_by_id_list": [(1, 10, "c10", 3), (1, 20, "c20", 3), (2, 40, "c40", 3)],
    "courses_of_instructor": [(20, "c20", 3, 1), (30, "c30", 3, 1)],
    "courses_without_enrollments": [(11, "c11"), (50, "c50")],
    "cross_department_enrollments": [("Arts", 2, 2), (None, 1, 1)],
    "dangling_department_references": [("students", 2, 99), ("instructors", 3, 98)],
    "department_name_collisions": [("Bio", [2, 3])],
    "department_teaching_pairs": [("Arts", 2, 2, 4), ("Bio", 1, 2, 2), (None, 1, 1, 1), ("Law", 1, 0, 0), ("Geo", 0, 1, 0)],
    "documents_json_roundtrip": [
        (1, "s1", "Arts", ADA), (2, "s2", None, [(10, "c10", "B", "2024-09-13"), (40, "c40", "C", JANUARY)]), (3, "s3", "Bio", []),
    ],
    "enrollment_dates_as_text": [(1, SEPTEMBER), (2, None), (3, "2024-09-13"), (4, JANUARY), (5, FIRST), (6, SECOND)],
    "enrollments_of_student": [(place, course, name, grade, day) for place, (course, name, grade, day) in enumerate(ADA)],
    "instructor_reach": [(1, 2, 3, 2), (2, 2, 2, 1), (3, 1, 1, 1), (4, 0, 0, 0), (5, 2, 3, 2)],
    "late_arriving_changes": [(2, 1, MIDNIGHT, LATE, 10_800)],
    "monthly_enrollments_by_department": [
        ("Arts", date(2024, 9, 1), 2, 2), ("Arts", None, 1, 1), (None, date(2025, 1, 1), 1, 1), ("Bio", date(2025, 2, 1), 2, 1),
    ],
    "out_of_order_changes": [(1, 1, 3), (2, 1, 3)],
    "repeat_enrollments": [(1, 10, 2, [1, 2])],
    "sql_over_documents": [("s1",), ("s2",), ("s3",)],
    "student_credit_totals": [(1, 4, 12, 3), (2, 2, 6, 2), (3, 0, 0, 0)],
    "student_enrollment_positions": [(1, 0, 10, "A"), (1, 1, 10, None), (1, 2, 30, "A"), (1, 3, 20, "B"), (2, 0, 10, "B"), (2, 1, 40, "C")],
    "students_without_enrollments": [(3, "s3")],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """The edge tables with three core lists and a feed: one change an hour old, one later and sent twice, one overtaking both."""
    feed = [
        (change, "update", enrollment, 1, 10, "A", None, MIDNIGHT, arrived)
        for change, enrollment, arrived in ((1, 1, datetime(2026, 9, 1, 1)), (2, 1, LATE), (2, 1, LATE), (3, 1, MIDNIGHT.replace(minute=59)), (4, 2, MIDNIGHT))
    ]
    schema = f"change_id bigint, op string, {ENROLLMENTS}, changed_at timestamp_ntz, arrived_at timestamp_ntz"
    tables = edge(spark) | {"core_requirements": core(spark, [[10, 20, 10], [40], []]), "enrollment_changes": spark.createDataFrame(feed, schema)}
    folder = tmp_path_factory.mktemp("edge")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, base, monkeypatch, name):
    for parameter, value in (("COURSE_ID", 10), ("INSTRUCTOR_ID", 2), ("STUDENT_ID", 1)):
        monkeypatch.setattr(jobs, parameter, value)
    assert normalize(getattr(jobs, name)(spark, base).collect()) == normalize(EXPECTED[name])
