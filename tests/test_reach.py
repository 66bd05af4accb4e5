"""Students reached and retained, and adjusted grade averages, against plain computations over all rows."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.plans import reach as R
from nestframe.plans.leniency import grading_leniency
from nestframe.session import Steps
from tests.fixtures import DEPARTMENTS, ENROLLMENTS, STUDENTS


def exact_reach(tables):
    names = {row.department_id: row.name for row in tables["departments"].collect()}
    department = {row.course_id: names.get(row.department_id) for row in tables["courses"].collect()}
    seen = defaultdict(lambda: defaultdict(set))
    for row in tables["enrollments"].filter("enrollment_date is not null").collect():
        seen[department[row.course_id]][row.enrollment_date.year].add(row.student_id)
    return {
        (name, first, last): len(set().union(*(students for year, students in years.items() if first <= year <= last)))
        for name, years in seen.items() for first in years for last in years if first <= last
    }


def test_spans_are_near_the_exact_counts(spark, odd):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("departments", "courses", "enrollments")}
    expected = exact_reach(tables)
    found = {tuple(row)[:3]: row.students for row in jobs.department_reach_by_years(spark, odd).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[key] - exact) <= 0.05 * exact for key, exact in expected.items())


def test_retention_by_hand(spark):
    """Two departments share a name; one student repeats a year, one has no dated enrollment, one no department."""
    departments = spark.createDataFrame([(1, "Bio"), (2, "Bio")], DEPARTMENTS)
    students = spark.createDataFrame([(1, "a", 1, None), (2, "b", 2, None), (3, "c", 9, None), (4, "d", 1, None)], STUDENTS)
    taken = [(1, 2020), (1, 2020), (1, 2022), (2, 2020), (3, 2022), (4, None)]
    enrollments = spark.createDataFrame([(k, student, 1, None, year and date(year, 3, 1)) for k, (student, year) in enumerate(taken)], ENROLLMENTS)
    found = sorted(map(tuple, R.student_retention(enrollments, students, departments).collect()), key=repr)
    assert found == [("Bio", 2020, 2020, 2, 2), ("Bio", 2020, 2021, 2, 0), ("Bio", 2020, 2022, 2, 1), (None, 2022, 2022, 1, 1)]
    assert R.student_retention(enrollments.filter("student_id = 4"), students, departments).isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_adjusted_averages_solve_the_equations(spark, seed):
    """Made-up grades with retakes, blanks, lower case and others that don't count; one course has its only student to itself."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(25), 100 + rng.randrange(8)) for _ in range(150)] + [(77, 177)]
    grades = [rng.choice(["A", "b ", " C", "D", "F", "W", "", None]) for _ in pairs[1:]] + ["F"]
    rows = [(k, student, course, grade, None) for k, ((student, course), grade) in enumerate(zip(pairs, grades))]
    points = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
    counted = [(("student", s), ("course", c), points[g.strip().upper()]) for _, s, c, g, _ in rows if (g or "").strip().upper() in points]
    names = sorted({name for student, course, _ in counted for name in (student, course)})
    mean = sum(p for *_, p in counted) / len(counted)
    matrix, right, own = np.eye(len(names)), np.zeros(len(names)), defaultdict(list)
    for student, course, p in counted:
        for name, other in ((student, course), (course, student)):
            k = names.index(name)
            matrix[k, k] += 1
            matrix[k, names.index(other)] += 1
            right[k] += p - mean
            own[name].append(p)
    effects = dict(zip(names, np.linalg.solve(matrix, right)))
    found = {(row.kind, row.id): row for row in grading_leniency(spark, spark.createDataFrame(rows, ENROLLMENTS)).collect()}
    assert found.keys() == effects.keys()
    for name, row in found.items():
        assert (row.grades, row.average) == (len(own[name]), pytest.approx(np.mean(own[name])))
        assert row.adjusted == pytest.approx(mean + effects[name], rel=1e-5, abs=1e-6)


def test_no_grades_no_averages(spark):
    assert grading_leniency(spark, spark.createDataFrame([(1, 1, 1, "W", None)], ENROLLMENTS)).isEmpty()


def test_leniency_leaves_grades_with_their_student_in_every_pass(spark, monkeypatch):
    plans, write = [], Steps.write

    def noted(steps, frame, name):
        plans.append(frame._jdf.queryExecution().toString().split("== Physical Plan ==")[1])
        return write(steps, frame, name)

    monkeypatch.setattr(Steps, "write", noted)
    rows = [(k, k % 7, k % 5, "ABC"[k % 3], None) for k in range(60)]
    grading_leniency(spark, spark.createDataFrame(rows, ENROLLMENTS))
    assert len(plans) > 3
    # Grades are dealt by student once; no grouping or join asks for it again.
    assert not [line for plan in plans for line in plan.splitlines() if "(student_id#" in line and "ENSURE_REQUIREMENTS" in line]
