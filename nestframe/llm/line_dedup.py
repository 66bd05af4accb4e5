"""Drop lines that repeat across documents, keeping each in the first document that has it.

Two Bloom filters record which line keys were seen once and which twice, so
lines that occur in a single document never leave the task that read them.
Only suspected repeats are shuffled, as 128-bit digests, to confirm that two
documents really share the line and to find the smallest document id with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from nestframe.llm.repeats import repeat_filter, suspected
from nestframe.llm.text import SPACES, texts
from nestframe.session import Steps

FILTER_BITS = 1 << 27
PROBES = 2
MIN_LENGTH = 10


def line_keys(text: bytes, min_length: int) -> list[bytes | None]:
    """For each line its digest after stripping ASCII white space and lower-casing A-Z; None if too short."""
    keys = [line.strip(SPACES).lower() for line in text.split(b"\n")]
    return [
        xxh3_128_digest(key) if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length) else None
        for key in keys
    ]


def _low_words(keys: set[bytes | None]) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(key[:8] for key in keys if key), dtype="<u8")


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, dropped``: for each document that loses lines, the digests of the keys it loses."""
    steps = Steps(docs.sparkSession, "line-dedup")
    rows = docs.select("doc_id", "text").filter("doc_id is not null")

    def distinct_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in texts(batch.column("text")):
            yield _low_words(set(line_keys(text, min_length)))

    seen_twice = docs.sparkSession.sparkContext.broadcast(repeat_filter(rows, distinct_keys, filter_bits, PROBES))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                keys = list(set(line_keys(text, min_length)) - {None})
                hits = suspected(seen_twice.value, _low_words(keys), filter_bits, PROBES)
                found += [key for key, hit in zip(keys, hits, strict=True) if hit]
                ids += [doc_id] * int(hits.sum())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "key"])

    lines = steps.write(rows.mapInArrow(suspects, "doc_id long, key binary"), "suspects")
    repeated = lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    # Written, so that the join below is not tied to this grouping and Spark can split a very frequent line.
    repeated = steps.write(repeated.select("key", "first"), "repeated")
    return (
        lines.join(repeated, "key")
        .filter("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    in lower case. Keys of at least ``min_length`` characters that two or more
    document ids hold stay only in the smallest of these ids, with all their
    occurrences there. ``n_lines`` counts the lines before dropping.

    A null or empty text is one empty line and comes back empty. Rows without a
    document id keep their text and take no part. Rows that repeat a document
    id are treated as parts of the same document. Other columns pass through;
    columns already named ``n_lines`` or ``n_dropped`` are replaced.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(column: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(column, dropped, strict=True):
            lines = (text or "").split("\n")
            left = lines
            if gone is not None:
                gone = set(gone)
                keys = line_keys(text.encode(), min_length)
                left = [line for line, key in zip(lines, keys, strict=True) if key not in gone]
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    dropped = repeated_lines(docs, min_length, filter_bits).select(F.col("doc_id").alias("__id"), F.col("dropped").alias("__dropped"))
    joined = docs.join(dropped, F.col("doc_id") == F.col("__id"), "left").withColumn("__kept", kept("text", "__dropped"))
    return joined.withColumns({name: F.col(f"__kept.{name}") for name in ("text", "n_lines", "n_dropped")}).drop("__id", "__dropped", "__kept")
