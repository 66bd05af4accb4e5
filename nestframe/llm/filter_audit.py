"""Show how text filters overlap: what each removes alone, after others, and on average.

A document is described by the set of filters it fails. Counting these sets
gives, for each of the 32 coalitions of five filters, how many documents it
removes together. Differences between coalitions are what a filter removes at
its place in an order. Its average share over all orders (the Shapley value)
is the difference of two Hart-Mas-Colell potentials, that of all filters and
that of all but this one, so orders needn't be summed up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.llm.text import texts
from nestframe.session import Steps

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2

_COPY = 1 << FILTERS.index("E")
_SIGNS = re.compile(rb"[#$%&*|]")
_NOT_CAPITALS = bytes(k for k in range(256) if not 65 <= k <= 90)


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits from A on.

    A: too few words. B: too few distinct words. C: too many capitals (A-Z). D: signs of markup.
    """
    words = text.split()
    capitals = len(text.translate(None, _NOT_CAPITALS))
    fails = [
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text.decode()),
        _SIGNS.search(text) is not None,
    ]
    return sum(failed << k for k, failed in enumerate(fails))


def failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id, part, fails`` for every row of ``docs``: the filters it fails, as bits from A on.

    E fails if a document with a smaller id has the identical text. A null text
    is an empty one, and a null ``part`` an empty string. Rows without an id
    never fail E; of rows that repeat an id, none is the other's copy.
    """
    steps = Steps(docs.sparkSession, "filter-audit")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(hashlib.sha256(text).digest(), failed_filters(text)) for text in texts(batch.column("text"))]
            columns = [pa.array([digest for digest, _ in found], pa.binary()), pa.array([fails for _, fails in found], pa.int32())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), *columns], names=["doc_id", "part", "digest", "fails"])

    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = steps.write(rows.mapInArrow(judge, "doc_id long, part string, digest binary, fails int"), "judged")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    # Written, so that the join below is not tied to this grouping and Spark can split a very large group.
    first = steps.write(first.select("digest", "first"), "first")
    copy = F.when(F.col("doc_id") > F.col("first"), _COPY).otherwise(0)
    return judged.join(first, "digest", "left").select("doc_id", "part", F.col("fails").bitwiseOR(copy).alias("fails"))


def coalition_sums(fails: np.ndarray, counts: np.ndarray, filters: int) -> list[int]:
    """For each set of filters (as bits), the sum of ``counts`` that fail any of them."""
    sets = np.arange(1 << filters)
    return (((sets[:, None] & fails[None, :]) != 0) @ counts).tolist()


def potentials(removed: list[int], filters: int) -> list[int]:
    """The potential of each removal game restricted to a set of filters, times the number of orders of all filters."""
    orders = factorial(filters)
    found = [0] * len(removed)
    for players in range(1, len(removed)):
        without = sum(found[players ^ 1 << k] for k in range(filters) if players >> k & 1)
        found[players] = (orders * removed[players] + without) // players.bit_count()  # leaves no remainder
    return found


def interactions(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every place in every order, for each ``part`` of ``rows``.

    ``rows`` has ``part``, ``fails`` (bits in the order of ``filters``, one
    letter each), and whether it is ``good`` and ``toxic``. There is one row
    for each part, ``filter_order`` and ``step`` (from 1), with counts of
    documents in that part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing its filter only), ``good_lost`` and ``toxic_lost`` (among those
    removed), and ``shapley``, what its filter removes, summed over all orders.
    An empty table gives an empty result.
    """
    n = len(filters)
    everything = (1 << n) - 1

    def report(group: pd.DataFrame) -> pd.DataFrame:
        fails = group.fails.to_numpy()
        removed, good, toxic = (coalition_sums(fails, group[name].to_numpy(), n) for name in ("documents", "good", "toxic"))
        potential = potentials(removed, n)
        total = int(group.documents.sum())
        out = []
        for order in permutations(range(n)):
            before = 0
            for step, k in enumerate(order, 1):
                after, others = before | 1 << k, everything ^ 1 << k
                gone = removed[after] - removed[before]
                out.append((
                    group.part.iloc[0], "".join(filters[j] for j in order), step, total - removed[after], gone, removed[1 << k] - gone,
                    removed[everything] - removed[others], good[after] - good[before], toxic[after] - toxic[before],
                    potential[everything] - potential[others],
                ))
                before = after
        return pd.DataFrame(out)

    counts = rows.groupBy("part", "fails").agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return counts.groupBy("part").applyInPandas(
        report,
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )
