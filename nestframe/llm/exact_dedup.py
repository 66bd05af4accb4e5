"""Find documents with equal texts; only possible repeats are shuffled.

Every text becomes a digest. A first pass over the digests fills two Bloom
filters (seen once, seen twice); a second pass asks the twice-seen one. A
digest it doesn't hold occurs once, so its document passes straight through.
The others are grouped by digest, which also clears false suspicions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.llm.repeats import repeat_filter, suspected
from nestframe.llm.text import texts
from nestframe.session import Steps

MAX_FILTER_BITS = 1 << 30  # 128 MB
BITS_PER_ROW = 8
PROBES = 2


def copies(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; ``digest``
    is the SHA-256 of that form. A null text is an empty one. Of ``group_size``
    equal texts the row with the largest ``doc_id``, ``keep_id``, is ``kept``;
    of rows that repeat this id as well, one is. A row without an id stays only
    if no equal text has one. Other columns are ignored, and an empty table
    gives an empty result.

    The filters grow with the table up to ``max_filter_bits``, a power of two.
    Beyond that more rows are shuffled, and results stay the same.
    """
    steps = Steps(docs.sparkSession, "exact-dedup")
    rows = docs.select("doc_id", "text").mapInArrow(_digests, "doc_id long, digest binary")
    rows = steps.write(rows.withColumn("row", F.monotonically_increasing_id()), "digests")
    marked = rows.withColumn("repeats", possible_repeat(rows, max_filter_bits))
    latest = F.max(F.struct("doc_id", "row")).alias("keep")
    groups = marked.filter("repeats").groupBy("digest").agg(latest, F.count("*").alias("group_size")).filter("group_size > 1")
    # Written, so that the join below is not tied to this grouping and Spark can split a very large group.
    groups = steps.write(groups, "groups")
    single = F.struct("doc_id", "row")
    alone = marked.filter("not repeats").select("doc_id", "digest", "row", single.alias("keep"), F.lit(1).cast("long").alias("group_size"))
    grouped = marked.filter("repeats").join(groups, "digest", "left")
    grouped = grouped.select("doc_id", "digest", "row", F.coalesce("keep", single).alias("keep"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return alone.unionByName(grouped).select(
        "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept")
    )


def possible_repeat(rows: DataFrame, max_filter_bits: int) -> Column:
    """Whether the ``digest`` of a row may occur in another of the ``rows``."""
    bits = 1 << 16
    needed = min(max_filter_bits, BITS_PER_ROW * rows.count())
    while bits < needed:
        bits *= 2
    # All digests of a batch at once, so that repeats within it count as well.
    table = repeat_filter(rows.select("digest"), lambda batch: iter([_first_words(batch.column("digest").to_pylist())]), bits, PROBES)
    seen_twice = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def held(digest: pd.Series) -> pd.Series:
        return pd.Series(suspected(seen_twice.value, _first_words(digest), bits, PROBES))

    return held("digest")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashlib.sha256(text.lower()).digest() for text in texts(batch.column("text"))]  # on bytes, lower() knows only ASCII
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "digest"])


def _first_words(digests: list[bytes] | pd.Series) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(digest[:8] for digest in digests), dtype="<u8")
