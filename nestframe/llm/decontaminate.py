"""Find benchmark items inside documents by greedy string tiling, also when their passages are reordered.

Seeds are rolling hashes (Karp-Rabin) of runs of a few words. A Bloom filter of
the benchmark's seeds, of fixed size, lets each task drop all positions of its
documents that no item shares; the rest is joined with the items' seeds. The
commonest seeds of an item, which together can't cover enough of it, find no
documents by themselves, so a phrase that many items share doesn't pair them
all with every document that holds it. For every pair found, seeds on one
diagonal form matches, and the longest match that overlaps no earlier one is
marked until none is left. An item counts as leaked if the marked tiles cover
most of its words, in whatever order they appear.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.llm.repeats import repeat_filter, suspected
from nestframe.llm.text import shingles, texts, word_hashes
from nestframe.session import Steps

WORDS = 5
PERCENT = 80
FILTER_BITS = 1 << 24
PROBES = 2


def tiles(pairs: list[tuple[int, int]], words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (document word, item word, length), longest first, from seed positions."""
    ordered = sorted(set(pairs), key=lambda pair: (pair[0] - pair[1], pair[0]))
    runs, start = [], 0
    for k in range(1, len(ordered) + 1):
        last = ordered[k - 1]
        if k == len(ordered) or ordered[k] != (last[0] + 1, last[1] + 1):
            runs.append((start - k + 1 - words, *ordered[start]))
            start = k
    heapq.heapify(runs)
    in_text: set[int] = set()
    in_item: set[int] = set()
    found = []
    while runs:
        negative, at, place = heapq.heappop(runs)
        length = -negative
        taken = [k for k in range(length) if at + k in in_text or place + k in in_item]
        if not taken:
            found.append((at, place, length))
            in_text.update(range(at, at + length))
            in_item.update(range(place, place + length))
            continue
        for a, b in zip([-1, *taken], [*taken, length], strict=True):  # what lies between taken words is a match as well
            if b - a - 1 >= words:
                heapq.heappush(runs, (a + 1 - b, at + a + 1, place + a + 1))
    return found


def leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, n_words, n_covered, n_tiles``: items whose words a document covers by ``percent`` or more.

    Tiles have at least ``words`` words; an item with fewer words is one seed
    and must occur whole. Items and documents without words, and rows without
    an id, match nothing. Rows that repeat an id count as one document or item,
    of which the longest text gives ``n_words``. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    steps = Steps(docs.sparkSession, "leaks")
    items = benchmark.select("item_id", "text").filter("item_id is not null")
    items = items.mapInArrow(_item_seeds(words), "item_id long, n_words int, size int, seed long, place int")
    items = steps.write(items.groupBy("item_id", "size", "seed").agg(F.max("n_words").alias("n_words"), F.collect_set("place").alias("places")), "items")

    def twice(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for seeds in batch.column("seed").to_numpy().view(np.uint64)[:, None]:
            yield seeds  # entered twice, each seed of the benchmark counts as repeated
            yield seeds

    known = context.broadcast(repeat_filter(items.select("seed").distinct(), twice, FILTER_BITS, PROBES))
    short = [row["size"] for row in items.filter(F.col("size") < words).select("size").distinct().collect()]

    def seeds_of_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seeds, places, lengths = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                hashes = word_hashes(text)
                for size in [words, *short]:
                    if len(hashes) < size:
                        continue
                    found = shingles(hashes, size)
                    at = np.flatnonzero(suspected(known.value, found, FILTER_BITS, PROBES))
                    ids.append(np.full(len(at), doc_id))
                    seeds.append(found[at].view(np.int64))
                    places.append(at.astype(np.int32))
                    lengths.append(np.full(len(at), size, dtype=np.int32))
            if ids:
                columns = [pa.array(np.concatenate(part)) for part in (ids, lengths, seeds, places)]
                yield pa.record_batch(columns, names=["doc_id", "size", "seed", "at"])

    shared = docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(seeds_of_docs, "doc_id long, size int, seed long, at int")
    shared = steps.write(shared.groupBy("doc_id", "size", "seed").agg(F.collect_set("at").alias("at")), "shared")
    likely = shared.join(telling_seeds(items, shared, percent), ["seed", "size"]).select("doc_id", "item_id").distinct()
    pairs = (
        shared.join(steps.write(likely, "pairs"), "doc_id")
        .join(items, ["item_id", "size", "seed"])
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"), F.max("size").alias("size"), F.sum(F.size("places")).alias("n_places"), F.collect_list(F.struct("at", "places")).alias("seeds"))
        .filter(100 * F.col("n_places") * F.col("size") >= percent * F.col("n_words"))
    )

    @F.pandas_udf("n_covered int, n_tiles int")
    def tiled(seeds: pd.Series, size: pd.Series) -> pd.DataFrame:
        found = [tiles([pair for seed in row for pair in product(seed["at"], seed["places"])], n) for row, n in zip(seeds, size, strict=True)]
        return pd.DataFrame({"n_covered": [sum(tile[2] for tile in row) for row in found], "n_tiles": [len(row) for row in found]}, dtype="int32")

    covered = pairs.withColumn("tiled", tiled("seeds", "size")).select("doc_id", "item_id", "n_words", "tiled.*")
    return covered.filter(100 * F.col("n_covered") >= percent * F.col("n_words"))


def telling_seeds(items: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """``item_id, size, seed``: seeds of which every document that covers ``percent`` of an item holds at least one.

    Each place of a seed covers at most ``size`` words. The seeds that most
    documents hold are left out as long as all their places cover too little.
    """
    known = items.join(shared.groupBy("size", "seed").agg(F.count("*").alias("n_docs")), ["size", "seed"], "left")
    item = Window.partitionBy("item_id")
    places = F.sum(F.size("places")).over(item.orderBy(F.desc("n_docs"), "size", "seed"))
    enough = 100 * places * F.max("size").over(item) >= percent * F.min("n_words").over(item)
    return known.withColumn("telling", enough).filter("telling and n_docs is not null").select("item_id", "size", "seed")


def _item_seeds(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.column("item_id").to_pylist(), texts(batch.column("text")), strict=True):
                hashes = word_hashes(text)
                size = min(words, len(hashes))
                rows += [(item_id, len(hashes), size, seed, place) for place, seed in enumerate(shingles(hashes, words).view(np.int64).tolist())]
            kinds = {"item_id": pa.int64(), "n_words": pa.int32(), "size": pa.int32(), "seed": pa.int64(), "place": pa.int32()}
            yield pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))

    return describe
