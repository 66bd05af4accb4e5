"""Exam slots in which no student has two exams at once.

Courses take their slots in blocks, within a block those with most students
first, and each takes the earliest slot that no course sharing a student with it
has. What a course must avoid is gathered through its students as sets of bits: a student's
set holds the courses of the block, or the slots given so far, and a course
joins the sets of its students. Pairs of courses, which grow with the square of
a student's courses, never become rows. Choosing the slots of one block takes
one short set per course and happens in the driver, whatever the number of
students.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.indexing import dense_index
from nestframe.session import Steps

BLOCK = 2048


def met_numbers(own: DataFrame, others: DataFrame) -> dict[int, int]:
    """For each course of ``own``, the set of ``number`` in the rows that ``others`` has for the same students, as bits."""
    word, bit = F.expr("number div 64").alias("word"), F.expr("shiftleft(1L, cast(number % 64 as int))")
    sets = others.groupBy("student_id", word).agg(F.bit_or(bit).alias("bits"))
    met = own.select("student_id", "course_id").join(sets, "student_id").groupBy("course_id", "word").agg(F.bit_or("bits").alias("bits"))
    found = defaultdict(int)
    for course, place, bits in met.collect():
        found[course] |= (bits % 2**64) << (64 * place)
    return found


def exam_timetable(enrollments: DataFrame, block: int = BLOCK) -> DataFrame:
    """``course_id, students, slot`` for every course with enrollments in progress (those without a grade).

    Courses that share a student have different slots, and no course could move
    to an earlier one. Repeated enrollments count once; rows without a student
    or a course are ignored. ``block`` courses choose their slots at a time.
    """
    spark = enrollments.sparkSession
    steps = Steps(spark, "timetable")
    taking = enrollments.filter("grade is null").select("student_id", "course_id").dropna().distinct()
    taking = steps.write(taking, "taking")
    courses = steps.write(taking.groupBy("course_id").agg(F.count("*").alias("students")), "courses")
    # Only students with several exams keep courses apart.
    busy = taking.groupBy("student_id").count().filter("count > 1")
    places = dense_index(courses, "course_id", "place")
    shared = steps.write(taking.join(busy, "student_id", "left_semi").join(places, "course_id"), "shared")
    slots = spark.createDataFrame([], "course_id long, slot int")
    for start in range(0, courses.count(), block):
        own = shared.filter(F.col("place").between(start, start + block - 1)).withColumn("number", F.col("place") - start)
        conflicts = met_numbers(own, own)
        taken = met_numbers(own, shared.join(slots.withColumnRenamed("slot", "number"), "course_id")) if start else defaultdict(int)
        holders, chosen = defaultdict(int), []
        waiting = own.groupBy("course_id", "number").agg(F.count("*").alias("students")).collect()
        for course, number, _ in sorted(waiting, key=lambda row: (-row.students, row.number)):
            slot = next(k for k in count(1) if not taken[course] >> k & 1 and not holders[k] & conflicts[course])
            holders[slot] |= 1 << number
            chosen.append((course, slot))
        slots = steps.write(slots.union(spark.createDataFrame(chosen, slots.schema)), "slots")
    return courses.join(slots, "course_id", "left").select("course_id", "students", F.coalesce("slot", F.lit(1)).alias("slot"))
