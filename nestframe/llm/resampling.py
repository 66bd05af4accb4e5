"""Draw documents so that their words are distributed like those of a target text.

Words are counted in a fixed number of hash buckets, over the corpus and over
the target. A bucket's gain says how much more frequent it is in the target; a
document's weight is the sum of its gains. With Gumbel noise added, the highest
scores are a draw without replacement in proportion to the exponential of the
weight. The cutoff is found by bisection over the written scores with exact
counts, so only the drawn rows are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestframe.llm.text import texts
from nestframe.session import Steps

BUCKETS = 10_000
SEED = 2024
PERCENT = 10
MIN_WORDS = 20

# Digits, letters and every byte of a non-ASCII character belong to words; all else separates them.
_WORD_BYTES = bytes(k if chr(k).isalnum() or k > 127 else 32 for k in range(256)).lower()


def word_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of up to ``longest`` words."""
    words = text.translate(_WORD_BYTES).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs += [b" ".join(words[k : k + size]) for k in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words all texts have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in texts(batch.column("text")):
                total += np.bincount(word_buckets(text, longest, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["bucket", "runs"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, runs in docs.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(seed: int, doc_id: int) -> int:
    """Gumbel noise of a document in thousandths, the same in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scores(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row of ``docs``.

    Features are all runs of up to ``longest`` words, repeats counted. A null
    text has none and weighs 0. A row without an id has no score. ``target``
    needs only ``text`` and may be empty.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                n_words, found = word_buckets(text, longest, buckets)
                weight = int(gains[found].sum())
                rows.append((doc_id, n_words, len(found), weight, None if doc_id is None else weight + noise(seed, doc_id)))
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.record_batch([pa.array([row[k] for row in rows], pa.int64()) for k in range(5)], names=names)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def least_bound(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest number that ``value`` doesn't exceed in at least ``wanted`` rows, by bisection."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        middle = (low + high) // 2
        if rows.filter(value <= middle).count() >= wanted:
            high = middle
        else:
            low = middle + 1
    return low


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """The ``scores`` of every row of ``docs`` and the ``rank`` of those drawn.

    Of the rows with an id and at least ``min_words`` words, ``percent`` are
    drawn (rounded down): those with the highest scores, ties going to the
    smaller id. Ranks count from 1 in that order; other rows have none. Rows
    that repeat an id are drawn one by one.
    """
    steps = Steps(docs.sparkSession, "resampling")
    scored = steps.write(scores(docs, target, longest, buckets, seed), "scores")
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    candidates = scored.filter(eligible)
    wanted = candidates.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = -least_bound(candidates, -F.col("score"), wanted)
    tied = candidates.filter(F.col("score") == cutoff)
    last_id = least_bound(tied, F.col("doc_id"), wanted - candidates.filter(F.col("score") > cutoff).count())
    drawn = eligible & ((F.col("score") > cutoff) | (F.col("score") == cutoff) & (F.col("doc_id") <= last_id))

    # Sorted by ranges; a row's number has its partition in the upper bits and its place there in the lower 33.
    placed = scored.filter(drawn).orderBy(F.desc("score"), "doc_id").withColumn("__row", F.monotonically_increasing_id())
    placed = steps.write(placed, "drawn").withColumn("__range", F.shiftright("__row", 33))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = placed.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"))
    rank = F.col("__start") + F.col("__row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.join(starts, "__range").select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scored.filter(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))
