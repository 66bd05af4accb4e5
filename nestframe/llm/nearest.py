"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample (iterative quantization) turns each vector into
a binary code whose Hamming distance follows the vectors' distance. A code is
split into substrings, each with an index from substring value to rows. Codes
within a Hamming radius r must agree with the query in at least one of m
substrings up to r / m bits, so looking up all values that near in every index
finds all of them. They are then ranked by the distance of the original vectors.

The table is indexed in blocks where it lies. Blocks of queries are sent to all
tasks, one after the other, and only the nearest found in each index block are
shuffled, so memory per task is bounded by the two block sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.session import Steps

SAMPLE = 10_000
INDEX_BLOCK = 16_384
QUERY_BLOCK = 16_384
SUBSTRING = 16
RECALL = 0.97


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, v``: vectors that are not null, not zero and hold only finite numbers, as doubles."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).alias("id"), v.alias("v")).filter(finite & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull())


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation that bring the sample as near as possible to the corners of a cube."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return mean, rotation


def codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of 16-bit substrings for each vector; short codes are padded with zero bits."""
    bits = np.packbits((vectors - mean) @ rotation > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, bits.shape[1] % 2))).view(np.uint16)


def learn_radius(sample: np.ndarray, found: np.ndarray, k: int, recall: float) -> int:
    """The Hamming radius that holds this share of the sample's own nearest neighbours."""
    queries = np.arange(0, len(sample), max(1, len(sample) // 500))
    squares = (sample**2).sum(axis=1)
    distance = squares - 2 * sample[queries] @ sample.T
    distance[np.arange(len(queries)), queries] = np.inf
    nearest = np.argpartition(distance, min(k, len(sample) - 1), axis=1)[:, :k]
    hamming = np.bitwise_count(found[queries][:, None] ^ found[nearest]).sum(axis=2)
    return int(np.quantile(hamming, recall, method="higher"))


class CodeIndex:
    """The substring indexes over one block of codes."""

    def __init__(self, block: np.ndarray) -> None:
        self.codes = block
        self.values, self.rows, self.starts = [], [], []
        for column in block.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.values.append(values)
            self.rows.append(order)
            self.starts.append(np.append(starts, len(order)))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code is at most ``radius`` bits from the query's."""
        near = np.zeros(len(self.codes), dtype=bool)
        for part, values, rows, starts in zip(query, self.values, self.rows, self.starts, strict=True):
            hit = np.bitwise_count(values ^ part) <= radius // len(query)
            near[rows[np.repeat(hit, np.diff(starts))]] = True
        rows = np.flatnonzero(near)
        return rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1) <= radius]


def nearest(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, <key>, score``: for each query the ``k`` nearest other rows found.

    ``score`` is the Euclidean distance in double precision; the nearest comes
    first and ties go to the smaller key. Vectors that are null, zero or hold a
    null or a number that is not finite take no part, nor do rows without a
    key, nor rows of another length than most of the sample. Queries get fewer
    rows only if there are fewer. An empty table gives an empty result.

    The rotation and the radius are learned on ``SAMPLE`` rows, chosen by hash;
    every row is indexed. Where a block holds fewer than ``k`` rows within the
    radius, it is widened until it does. Rows that repeat a key count once, as
    the nearest of them; queries that repeat a key are asked once.
    """
    out = f"query_id long, {key} long, score double"
    usable = usable_vectors(rows, key, vector)
    sample = [row.v for row in usable.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()]
    if not sample:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    width = int(np.bincount([len(v) for v in sample]).argmax())
    sample = np.array([v for v in sample if len(v) == width])
    usable = usable.filter(F.size("v") == width)
    mean, rotation = learn_rotation(sample)
    radius = learn_radius(sample, codes(sample, mean, rotation), k, recall) if len(sample) > k else width

    asked = usable_vectors(queries, key, vector).filter(F.size("v") == width).groupBy("id").agg(F.min("v").alias("v"))
    steps = Steps(rows.sparkSession, "nearest")
    asked = steps.write(asked, "queries")
    groups = max(1, -(-asked.count() // QUERY_BLOCK))

    def search(query_ids: np.ndarray, query_vectors: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        index = CodeIndex(codes(vectors, mean, rotation))
        found = []
        for query_id, query, code in zip(query_ids, query_vectors, codes(query_vectors, mean, rotation), strict=True):
            reach = radius
            while True:
                near = index.within(code, reach)
                near = near[ids[near] != query_id]
                if reach >= width or len(near) >= k and len(np.unique(ids[near])) >= k:
                    break
                reach += len(code)
            score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], score))
            firsts = np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]
            best = order[firsts]
            found.append((np.full(len(best), query_id), ids[near[best]], score[best]))
        return pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*found, strict=True)], names=["query_id", key, "score"])

    def searched(group: int) -> DataFrame:
        block = asked.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        if not block:
            return rows.sparkSession.createDataFrame([], out)
        sent = rows.sparkSession.sparkContext.broadcast((np.array([row.id for row in block]), np.array([row.v for row in block])))

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors, held = [], [], 0
            for batch in batches:
                ids.append(batch.column("id").to_numpy().astype(np.int64))
                vectors.append(np.asarray(batch.column("v").flatten(), dtype=np.float64))
                held += batch.num_rows
                if held >= INDEX_BLOCK:
                    yield search(*sent.value, np.concatenate(ids), np.concatenate(vectors).reshape(-1, width))
                    ids, vectors, held = [], [], 0
            if held:
                yield search(*sent.value, np.concatenate(ids), np.concatenate(vectors).reshape(-1, width))

        return steps.write(usable.mapInArrow(visit, out), f"found-{group}")

    pairs = reduce(DataFrame.unionByName, map(searched, range(groups))).groupBy("query_id", key).agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", key)
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
