"""Forecasts of held-out months against repeating the year before, and against enrollments that come later."""

from collections import Counter
from datetime import date

import pytest

from nestframe.plans.forecast import enrollment_forecast
from tests.conftest import data_root
from tests.fixtures import COURSES, ENROLLMENTS


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_better_than_repeating_the_year_before(spark, folder):
    courses, enrollments = (spark.read.parquet(f"{data_root()}/{folder}/{name}.parquet") for name in ("courses", "enrollments"))
    days = enrollments.filter("enrollment_date is not null").selectExpr("course_id", "trunc(enrollment_date, 'month')")
    counts = Counter(map(tuple, days.collect()))
    rows = enrollment_forecast(courses, enrollments).collect()
    last = max(month for _, month in counts)
    months = {last.year * 12 + last.month + k for k in range(-11, 13)}
    assert {row.month.year * 12 + row.month.month for row in rows} == months
    assert len(rows) == len({(row.course_id, row.month) for row in rows}) == 24 * courses.count()
    assert all(row.expected >= 0 and row.held_out == (row.month <= last) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert all(row.enrolled == counts[row.course_id, row.month] for row in held_out)
    assert all(row.enrolled is None for row in rows if not row.held_out)
    repeated = sum(abs(row.enrolled - counts[row.course_id, row.month.replace(year=row.month.year - 1)]) for row in held_out)
    assert sum(abs(row.enrolled - row.expected) for row in held_out) <= repeated


def test_held_out_months_are_not_learned_from(spark):
    """Made-up enrollments, each March and in one other month; the last year is changed, and a course has none at all."""
    courses = spark.createDataFrame([(1, "c1", 1, 3), (2, "c2", 1, 3), (3, "c3", 1, 3)], COURSES)
    days = [(course, date(year, month, 5)) for year in range(2018, 2025) for course in (1, 2) for month in (3, 5 * course) for _ in range(course + year % 2)]

    def held_out(taken):
        rows = spark.createDataFrame([(k, k, course, None, day) for k, (course, day) in enumerate(taken)], ENROLLMENTS)
        return {(row.course_id, row.month): row.expected for row in enrollment_forecast(courses, rows).filter("held_out").collect()}

    end = [(1, date(2025, 12, 1))]
    found = held_out(days + end)
    assert found == pytest.approx(held_out(days + end + [(2, date(2025, 7, 1))] * 50))
    assert {month for (course, month), expected in found.items() if course == 3 and expected > 0} == set()
    # Two years are too short to learn from: the first is repeated.
    short = held_out([(1, date(2023, 3, 1)), (1, date(2023, 3, 9)), (2, date(2024, 12, 1))])
    assert {key: expected for key, expected in short.items() if expected} == {(1, date(2024, 3, 1)): 2.0}


def test_no_dates_no_forecast(spark):
    courses = spark.createDataFrame([(1, "c1", 1, 3)], COURSES)
    assert enrollment_forecast(courses, spark.createDataFrame([(1, 1, 1, None, None)], ENROLLMENTS)).isEmpty()
