"""Positions within groups that stay balanced when one group holds a large share of the rows.

A window partitioned by the group key sorts each group in one task, so a
group holding a third of all rows is a third of the data in one task. Here
each group is cut into pieces by fixed-width ranges of its numeric order
column: rows are numbered inside their (key, piece), and a piece's offset is
the number of the key's rows in earlier pieces, from a small table of piece
sizes. With unique order values a piece holds at most ``chunk`` rows, so no
task sorts more than that for one key; the pieces of a key form one window
of piece sizes, one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000


def position_within(df: DataFrame, key: str, order: str, name: str = "position", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``df`` plus ``name``: the 0-based rank of each row within its ``key`` by the numeric ``order``."""
    cut = df.withColumn("__piece", F.floor(F.col(order) / F.lit(chunk)).cast("bigint"))
    local = cut.withColumn(
        "__local", F.row_number().over(Window.partitionBy(key, "__piece").orderBy(order)) - 1
    )
    sizes = cut.groupBy(key, "__piece").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("__k"), F.col("__piece").alias("__p"), F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    same = local[key].eqNullSafe(offsets["__k"]) & local["__piece"].eqNullSafe(offsets["__p"])
    ranked = local.join(offsets, same)
    return ranked.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__piece", "__local", "__offset", "__k", "__p"
    )


def max_before(
    df: DataFrame, key: str, order: str, value: str, name: str, chunk: int
) -> DataFrame:
    """``df`` plus ``name``: the largest ``value`` among rows of the same key with a strictly smaller ``order``.

    Computed in pieces like ``position_within``: a running maximum inside
    each (key, piece) and, from a small table of per-piece maxima, the
    maximum over the key's earlier pieces.
    """
    cut = df.withColumn("__piece", F.floor(F.col(order) / F.lit(chunk)).cast("bigint"))
    inside = Window.partitionBy(key, "__piece").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = cut.withColumn("__inside", F.max(value).over(inside))
    tops = cut.groupBy(key, "__piece").agg(F.max(value).alias("__top"))
    earlier = Window.partitionBy(key).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    prefix = tops.select(F.col(key).alias("__k"), F.col("__piece").alias("__p"), F.max("__top").over(earlier).alias("__prefix"))
    same = local[key].eqNullSafe(prefix["__k"]) & local["__piece"].eqNullSafe(prefix["__p"])
    joined = local.join(prefix, same)
    return joined.withColumn(name, F.greatest("__inside", "__prefix")).drop("__piece", "__inside", "__k", "__p", "__prefix")
