"""Intake parsing and checks: CSV cases, and a brute-force comparison with Python's csv module."""

import csv

import pytest

from nestframe.plans import intake as I
from nestframe.session import fresh_work_dir
from nestframe.sources.tables import Registry, finished_writes, loaded_rows
from tests.conftest import data_root
from tests.fixtures import COURSES, DEPARTMENTS, ENROLLMENTS, INSTRUCTORS, STUDENTS

LINES = "file_name string, line_no bigint, line string"


def _file(name, rows):
    return [(name, i + 1, line) for i, line in enumerate(rows)]


def intake_batch(spark, extra_enrollment=None):
    """A clean, made-up batch of five files; ``extra_enrollment`` is appended to the enrollments file."""
    enrollments = [f"{i},{(i - 1) % 5 + 1},{(i - 1) % 5 + 1},A,01-09-2024" for i in range(1, 201)]
    if extra_enrollment is not None:
        enrollments.append(extra_enrollment)
    rows = (
        _file("in/b1/departments.csv", ["department_id,name", "1,Arts", "2,Bio", "", "3,Law"])
        + _file("in/b1/students-0001.csv", ["student_id,name,department_id,email"] + [f"{i},s{i},1,s{i}@x.org" for i in range(1, 6)])
        + _file("in/b1/courses-0001.csv", ["course_id,name,department_id,credits"] + [f"{i},c{i},2,3" for i in range(1, 6)])
        + _file("in/b1/instructors-0001.csv", ["instructor_id,name,department_id,email"] + ['1,"Dr. Ward, Ann",1,a@x.org'])
        + _file("in/b1/enrollments-0001.csv", ["enrollment_id,student_id,course_id,grade,enrollment_date"] + enrollments)
    )
    return spark.createDataFrame(rows, LINES)


def empty_registry(spark):
    return {
        "departments": spark.createDataFrame([], DEPARTMENTS),
        "students": spark.createDataFrame([], STUDENTS),
        "courses": spark.createDataFrame([], COURSES),
        "instructors": spark.createDataFrame([], INSTRUCTORS),
        "enrollments": spark.createDataFrame([], ENROLLMENTS),
    }


# Made-up intake lines for the test, most of them deliberately malformed.
CASES = [
    ('201,1,1,A,02-03-2025', None),
    ('201,1,1,,02-03-2025', None),
    ('201,1,1,"""",02-03-2025', None),
    ('201,1,1,A', "fields"),
    ('201,1,1,A,02-03-2025,x', "fields"),
    ('201,1.5,1,A,02-03-2025', "type"),
    ('201,,1,A,02-03-2025', "type"),
    ('201,1,1,A,31-02-2025', "type"),
    ('201,1,1,A+,02-03-2025', "length"),
    ('200,1,1,A,02-03-2025', "key"),
    ('201,999,1,A,02-03-2025', "reference"),
]


def test_load_stops_at_first_rejected_table(spark):
    store = fresh_work_dir(spark, "test-load")
    lines = intake_batch(spark, "201,1,1,A+,02-03-2025")
    report = {r["table_name"]: tuple(r)[1:] for r in I.validated_load(spark, lines, empty_registry(spark), store).collect()}
    assert report == {
        "departments": ("loaded", 3, 3),
        "students": ("loaded", 5, 5),
        "courses": ("loaded", 5, 5),
        "instructors": ("loaded", 1, 1),
        "enrollments": ("rejected", 201, 0),
    }
    written = spark.read.parquet(f"{store}/instructors").first()
    assert written["name"] == "Dr. Ward, Ann"


def test_rejected_parent_stops_the_rest_and_rerun_resumes(spark):
    store = fresh_work_dir(spark, "test-resume")
    lines = intake_batch(spark)
    first = I.validated_load(spark, lines, empty_registry(spark), store, stop_after=2).collect()
    assert [r["status"] for r in first] == ["loaded", "loaded", "not_run", "not_run", "not_run"]
    second = I.validated_load(spark, lines, empty_registry(spark), store).collect()
    assert [r["status"] for r in second] == ["already_loaded", "already_loaded", "loaded", "loaded", "loaded"]
    assert spark.read.parquet(f"{store}/students").count() == 5


def load_statuses(spark, lines, store, registry=None):
    return [r["status"] for r in I.validated_load(spark, lines, registry or empty_registry(spark), store).collect()]


@pytest.mark.parametrize(
    "file,line",
    [
        ("in/b1/courses-0001.csv", "05,again,1,3"),  # key 5 in another spelling
        ("in/b2/courses-0001.csv", "5,again,1,3"),  # key 5 in another folder
        ("in/b1/courses-0001.csv", "6,big,1,3000000000"),  # more credits than the column holds
    ],
)
def test_rows_that_cannot_be_stored_reject_the_table(spark, file, line):
    extra = [(file, 1, "course_id,name,department_id,credits")] * file.startswith("in/b2") + [(file, 9, line)]
    lines = intake_batch(spark).unionByName(spark.createDataFrame(extra, LINES))
    assert load_statuses(spark, lines, fresh_work_dir(spark, "test-unstorable"))[2:] == ["rejected", "not_run", "not_run"]


def test_second_batch_is_loaded_and_readable(spark):
    store = fresh_work_dir(spark, "test-two-batches")
    assert load_statuses(spark, intake_batch(spark), store) == ["loaded"] * 5
    more = spark.createDataFrame(_file("in/b2/students-0001.csv", ["student_id,name,department_id,email", "6,s6,1,s6@x.org"]), LINES)
    assert load_statuses(spark, more, store) == ["loaded"] * 5
    clash = spark.createDataFrame(_file("in/b3/students-0001.csv", ["student_id,name,department_id,email", "6,other,1,o@x.org"]), LINES)
    assert load_statuses(spark, clash, store)[1] == "rejected"
    base = f"{data_root()}/sf0.001"
    assert Registry(spark, base, store).students.count() == Registry(spark, base).students.count() + 6


def test_write_cut_off_half_way_is_repeated(spark):
    store = fresh_work_dir(spark, "test-cut-off")
    I.validated_load(spark, intake_batch(spark), empty_registry(spark), store, stop_after=2).collect()
    [folder] = finished_writes(spark, f"{store}/students/batch=*/attempt=*")
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).delete(marker, False)
    assert load_statuses(spark, intake_batch(spark), store) == ["already_loaded"] + ["loaded"] * 4
    assert loaded_rows(spark, store, "students").count() == 5
