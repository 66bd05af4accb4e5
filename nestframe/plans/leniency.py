"""How generously courses grade and how well students do, each allowing for the other.

Every counted grade is explained as the overall mean plus an effect of its
course plus one of its student. An effect is the sum of what is left of its
grades, divided by their number plus one, which draws effects with few grades
towards zero. Without the students' effects these are linear equations for
the courses with a symmetric positive matrix; the conjugate gradient method
solves them in few passes over the (student, course) pairs. All pairs of a
student are kept in one partition, so that a pass moves only sums per course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestframe.plans.progress import POINTS, letter
from nestframe.session import Steps
from nestframe.sources.cache import cached


def _over_students(pairs: DataFrame, value) -> DataFrame:
    """``course_id, moved``: each student's summed ``value``, divided by their grades plus one, summed over each course's grades."""
    student = Window.partitionBy("student_id")
    shares = pairs.withColumn("__effect", F.sum(value).over(student) / (F.sum("grades").over(student) + 1))
    return shares.groupBy("course_id").agg(F.sum(F.col("grades") * F.col("__effect")).alias("moved"))


def _total(frame: DataFrame, value) -> float:
    return frame.agg(F.sum(value)).first()[0] or 0.0


def _course_effects(pairs: DataFrame, steps: Steps, precision: float, passes: int) -> DataFrame:
    """``course_id, effect``: the solution, its remaining error below ``precision`` of the first."""
    weights = pairs.groupBy("course_id").agg((F.sum("grades") + 1).alias("weight"), F.sum("left").alias("left"))
    rest = F.col("left") - F.col("moved")
    state = weights.join(_over_students(pairs, F.col("left")), "course_id").select(
        "course_id", "weight", F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / F.col("weight")).alias("direction")
    )
    state = steps.write(state, "state")
    size = F.col("rest") * F.col("rest") / F.col("weight")
    error = first_error = _total(state, size)
    for _ in range(passes):
        if error <= first_error * precision**2:
            return state.select("course_id", "effect")
        moved = _over_students(pairs.join(state.select("course_id", "direction"), "course_id"), F.col("grades") * F.col("direction"))
        change = F.col("weight") * F.col("direction") - F.col("moved")
        tried = steps.write(state.join(moved, "course_id").withColumn("change", change).drop("moved"), "tried")
        length = error / _total(tried, F.col("direction") * F.col("change"))
        tried = tried.withColumn("effect", F.col("effect") + length * F.col("direction")).withColumn("rest", F.col("rest") - length * F.col("change"))
        before, error = error, _total(tried, size)
        direction = F.col("rest") / F.col("weight") + (error / before) * F.col("direction")
        state = steps.write(tried.withColumn("direction", direction).drop("change"), "state")
    raise ArithmeticError(f"no solution after {passes} passes")


def grading_leniency(spark: SparkSession, enrollments: DataFrame, precision: float = 1e-7, passes: int = 500) -> DataFrame:
    """``kind, id, grades, average, adjusted`` of every course and student with a counted grade.

    ``adjusted`` is the mean of all grades plus the effect. Retakes count each
    time; without any counted grade the result is empty.
    """
    steps = Steps(spark, "leniency")
    points = F.create_map(*[F.lit(part) for pair in POINTS.items() for part in pair])
    graded = enrollments.withColumn("__letter", letter(F.col("grade"))).filter("__letter is not null")
    # Dealt by student, the rows of a pair are together too.
    dealt = graded.select("student_id", "course_id", points[F.col("__letter")].alias("points")).repartition("student_id")
    pairs = dealt.groupBy("student_id", "course_id").agg(F.count("*").alias("grades"), F.sum("points").alias("points"))
    with cached(pairs.sortWithinPartitions("student_id")) as pairs:
        mean = pairs.agg(F.try_divide(F.sum("points"), F.sum("grades"))).first()[0] or 0.0
        pairs = pairs.withColumn("left", F.col("points") - mean * F.col("grades"))
        known = pairs.join(_course_effects(pairs, steps, precision, passes), "course_id")

        def rows(kind: str, effect) -> DataFrame:
            found = known.groupBy(F.col(f"{kind}_id").alias("id")).agg(
                F.sum("grades").alias("grades"), (F.sum("points") / F.sum("grades")).alias("average"), (mean + effect).alias("adjusted")
            )
            return found.select(F.lit(kind).alias("kind"), "id", "grades", "average", "adjusted")

        students = F.sum(F.col("left") - F.col("grades") * F.col("effect")) / (F.sum("grades") + 1)
        return steps.write(rows("course", F.first("effect")).unionByName(rows("student", students)), "leniency")
