"""Enrollments to expect in each course and month of the coming year.

A month's count is explained by the same month one, two and three years before
and by the monthly average of the year that ended twelve months earlier. One
linear model of these, learned from all courses, serves every course; all four
are known a year ahead.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.session import Steps

YEARS = (1, 2, 3)
KNOWN = [*(f"__{years}_years_before" for years in YEARS), "__average"]


def _monthly(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``course_id, month, ahead, enrolled`` and what is known a year before, from the first month to a year after the last.

    ``ahead`` is the month's distance from the last one with enrollments.
    """
    month = F.trunc("enrollment_date", "month").alias("month")
    counts = enrollments.filter("enrollment_date is not null").groupBy("course_id", month).agg(F.count("*").alias("enrolled"))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    first, last = (F.lit(day).cast("date") for day in (first, last))
    # At least the two years that are reported.
    start = F.least(first, F.add_months(last, -11))
    grid = courses.select("course_id", F.explode(F.sequence(start, F.add_months(last, 12), F.expr("interval 1 month"))).alias("month"))
    ahead = F.months_between("month", last).cast("int")
    rows = grid.join(counts, ["course_id", "month"], "left").withColumn("ahead", ahead)
    rows = rows.withColumn("enrolled", F.coalesce("enrolled", F.lit(0)))
    by_month = Window.partitionBy("course_id").orderBy("month")
    before = {name: F.lag("enrolled", 12 * years).over(by_month) for name, years in zip(KNOWN, YEARS)}
    return rows.withColumns(before | {"__average": F.avg("enrolled").over(by_month.rowsBetween(-23, -12))})


def _expected(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with ``expected``; without three years to learn from, the last year is repeated."""
    features = VectorAssembler(inputCols=KNOWN, outputCol="__known")
    train = train.dropna(subset=KNOWN)
    repeated = F.coalesce(KNOWN[0], F.lit(0)).cast("double")
    if train.isEmpty():
        return rows.withColumn("expected", repeated)
    model = LinearRegression(featuresCol="__known", labelCol="enrolled", predictionCol="__predicted", fitIntercept=False, regParam=1e-6)
    predicted = model.fit(features.transform(train)).transform(features.transform(rows.na.fill(0, KNOWN)))
    return predicted.withColumn("expected", F.greatest(F.col("__predicted"), F.lit(0.0)))


def enrollment_forecast(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``course_id, month, held_out, enrolled, expected`` for the last year with enrollments and the one after it.

    The last year is held out: its forecasts are learned from the months before
    it only, so that ``enrolled`` shows how good they are. Without dated
    enrollments there is no last month, and the result is empty.
    """
    rows = Steps(courses.sparkSession, "forecast").write(_monthly(courses, enrollments), "months")
    held_out = _expected(rows.filter("ahead between -11 and 0"), rows.filter("ahead < -11"))
    coming = _expected(rows.filter("ahead > 0"), rows.filter("ahead <= 0"))
    both = held_out.select("course_id", "month", F.lit(True).alias("held_out"), "enrolled", "expected")
    return both.unionByName(coming.select("course_id", "month", F.lit(False).alias("held_out"), F.lit(None).cast("long").alias("enrolled"), "expected"))
