"""Relational databases over JDBC.

``jdbc_append`` appends a table with batched inserts, one transaction per
partition; ``jdbc_extract`` reads a whole table split into key ranges read in
parallel, from the predicates of ``key_ranges``. Spark's JDBC writer commits per partition, so a failure part way
through can leave part of a table written: validate first (see
``nestframe.plans.intake``) and make loads rerunnable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batchsize: int = 10_000) -> None:
    """Append the rows of ``df`` to the existing table ``table``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    df.write.jdbc(url, table, mode="append", properties=props)


def key_ranges(key: str, lower: int, upper: int, partitions: int) -> list[str]:
    """SQL predicates splitting ``key`` into ``partitions`` ranges between ``lower`` and ``upper``.

    The bounds only shape the ranges: the first range is open below and also
    takes null keys, the last is open above, and neighbouring ranges share a
    boundary that belongs to the upper one, so every row falls in exactly one
    range whatever the bounds or the number of ranges.
    """
    partitions = min(partitions, upper - lower)
    if partitions <= 1:
        return ["1 = 1"]
    cuts = [lower + (upper - lower) * i // partitions for i in range(1, partitions)]
    out = [f"{key} < {cuts[0]} OR {key} IS NULL"]
    out += [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
    out.append(f"{key} >= {cuts[-1]}")
    return out


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read all of ``table`` in parallel key ranges between ``lower`` and ``upper``, one task per range."""
    return spark.read.jdbc(url, table, predicates=key_ranges(key, lower, upper, partitions), properties=dict(properties or {}))


def ranged_read(table: DataFrame, key: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """The rows of ``table`` read as the union of its key ranges, each range its own filtered scan.

    The same ranges ``jdbc_extract`` sends to a database, applied to any
    table (each filter reaches the scan), so the exactly-once property of
    the split can be checked without a database.
    """
    parts = [table.filter(F.expr(p)) for p in key_ranges(key, lower, upper, partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
