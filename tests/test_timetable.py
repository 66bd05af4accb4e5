"""Exam slots checked against all pairs of courses that share a student."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from nestframe import jobs
from nestframe.plans.timetable import exam_timetable
from tests.fixtures import ENROLLMENTS


def check(enrollments, timetable):
    """No clash, no course that could move earlier, and the right students per course."""
    taken, members = defaultdict(set), defaultdict(set)
    for row in enrollments.filter("grade is null").collect():
        taken[row.student_id].add(row.course_id)
        members[row.course_id].add(row.student_id)
    conflicts = defaultdict(set)
    for courses in taken.values():
        for a, b in combinations(courses, 2):
            conflicts[a].add(b)
            conflicts[b].add(a)
    rows = timetable.collect()
    slots = {row.course_id: row.slot for row in rows}
    assert len(rows) == len(slots)
    assert {row.course_id: row.students for row in rows} == {course: len(students) for course, students in members.items()}
    for course, slot in slots.items():
        others = {slots[other] for other in conflicts[course]}
        assert slot not in others
        assert set(range(1, slot)) <= others


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_registry_timetable(spark, request, folder):
    base = request.getfixturevalue(folder)
    check(spark.read.parquet(f"{base}/enrollments.parquet"), jobs.exam_timetable(spark, base))


def test_busy_students_and_lonely_courses(spark):
    """Made-up enrollments: one student takes twelve courses, one course has no other beside it, some rows repeat."""
    rng = random.Random(5)
    pairs = [(1, course) for course in range(12)] + [(rng.randrange(2, 40), rng.randrange(30)) for _ in range(60)] + [(99, 77)]
    rows = [(k, student, course, None, None) for k, (student, course) in enumerate(pairs + pairs[:9])]
    rows += [(1000, 99, 1, "A", None), (1001, 98, 78, "F", None)]
    enrollments = spark.createDataFrame(rows, ENROLLMENTS)
    found = exam_timetable(enrollments, block=7)
    check(enrollments, found)
    assert found.filter("course_id = 77").first().slot == 1
    assert exam_timetable(enrollments.filter("grade = 'A'")).isEmpty()
