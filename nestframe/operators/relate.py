"""Joins between registry tables and documents, and top-k.

* ``lookup_optional`` adds attributes of a many-to-one parent; a miss gives null.
* ``lookup_required`` does the same but fails the job on a miss.
* ``associate_by_attribute`` pairs rows of two tables that share an attribute,
  null matching null.
* ``resolve_references`` keeps the rows whose key occurs in another frame's array.
* ``with_parameters`` attaches a small parameter table to every row.
* ``in_even_tasks`` deals rows by a key, about as many to each task.
* ``top_k`` ranks and keeps the first k rows.

No explicit broadcast hints are given for tables whose size grows with the
data: Spark's size estimate (``spark.sql.autoBroadcastJoinThreshold``) and
adaptive execution decide at run time, falling back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import required

# Rows a key set may hold to be copied to every task instead of shuffled.
MAX_BROADCAST_ROWS = 1_000_000
# Rows of a few numbers that a task groups in its memory.
ROWS_PER_TASK = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, else leave the join to the planner.

    Used where the small side's size is unknown to the planner (a
    checkpointed or derived set of keys) and the other side is a large
    table that should be filtered where it lies rather than shuffled. The
    count stops after ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_even_tasks(rows: DataFrame, key: str, most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt by ``key`` to so many tasks that each gets about ``most`` rows or fewer.

    Used before rows are grouped by ``key`` and more columns: groups nearly as
    many as rows don't shrink before they are moved, and would fill the memory
    of a task that reads a large piece of a well compressed file.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // most))
    return rows.repartition(tasks, key)


def lookup_optional(
    df: DataFrame, dim: DataFrame, on: str, columns: Sequence[str], dim_key: str | None = None
) -> DataFrame:
    """Left join ``columns`` of ``dim`` onto ``df`` by ``df[on] == dim[dim_key]``."""
    dim_key = dim_key or on
    right = dim.select(F.col(dim_key).alias(on), *columns)
    return df.join(right, on=on, how="left")


def lookup_required(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str],
    dim_key: str | None = None,
    what: str | None = None,
) -> DataFrame:
    """Like ``lookup_optional``, but a missing or null key fails the job.

    The failure is an expression evaluated with the join, so no separate pass
    over the data is needed to find misses.
    """
    dim_key = dim_key or on
    flag = f"__{on}_found"
    right = dim.select(F.col(dim_key).alias(on), F.lit(True).alias(flag), *columns)
    joined = df.join(right, on=on, how="left")
    message = f"{what or on}: reference has no parent row"
    out = [
        required(F.col(c), F.col(flag), message).alias(c) if c in columns else F.col(c)
        for c in joined.columns
        if c != flag
    ]
    return joined.select(*out)


def associate_by_attribute(
    left: DataFrame, right: DataFrame, left_attr: str, right_attr: str, how: str = "inner"
) -> DataFrame:
    """Pair rows sharing an attribute value, null matching null (an equi-join)."""
    return left.join(right, left[left_attr].eqNullSafe(right[right_attr]), how)


def resolve_references(
    owner: DataFrame, array_column: str, target: DataFrame, target_key: str = "_id"
) -> DataFrame:
    """Rows of ``target`` whose key occurs in some ``owner`` row's array (a semi-join)."""
    keys = owner.select(F.explode(array_column).alias(target_key))
    return target.join(keys, on=target_key, how="left_semi")


def with_parameters(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Attach every row of a parameter table to every row of ``df``; a small one is copied to every task."""
    return df.crossJoin(bounded_broadcast(parameters))


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str | Column]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_break`` ascending.

    Sort and limit together plan as a per-partition top-k followed by one merge
    of k rows per partition, never a full sort.
    """
    return df.orderBy(F.col(measure).desc(), *tie_break).limit(k)
