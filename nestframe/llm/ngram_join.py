"""Group documents whose sets of word n-grams are similar, by a size-aware heavy-light join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold t. Their groups are the connected components of these links.

1. Shingles that occur in one document only can't be shared. Half of all
   shingles are dealt by hash to tasks that count, for each set, those that no
   other set holds; a set with more than 1 - t of such shingles links with
   nothing and is done. Exact copies of a set are represented by one of them.
2. The shared shingles of a set, in hash order behind its unshared ones, give
   its index entries: linked sets share at least one of the first
   n - ceil(t n) + 1 shingles and, if the overlap is two or more, a pair out of
   one shingle more. Small sets are indexed under every such pair, which hardly
   ever meet by chance. Large sets would have too many pairs, so the lists of
   their single shingles are scanned instead. The boundary is the size at which
   enumerating the pairs costs as many rows as scanning lists of mean length.
3. Within a list, sets of other components are compared with one hub (the set
   with the fewest unshared shingles), which joins most groups of copies at
   once. Hubs retire; what is left in lists with several components and could
   still link is compared with more hubs in the next round, until nothing is
   left. So every link between components is found, and sets that are already
   in one component are never paired up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from nestframe.llm.repeats import repeat_filter, suspected
from nestframe.llm.text import shingle_set, shingles, texts
from nestframe.operators.graph import connected_components
from nestframe.session import Steps

FILTER_BITS = 1 << 30  # 128 MB
BITS_PER_HASH = 8
BITS_PER_ID = 32
PARTS = 32  # in which shingles are counted, at least
TEXT_PER_PART = 1 << 27  # bytes; their shingles are counted in the memory of one task
HUBS = 32
SKETCH = ["sketch_0", "sketch_1", "sketch_2", "sketch_3"]
DESCRIPTION = ["id", "n", "alone", *SKETCH]


def shingle_groups(docs: DataFrame, size: int = 4, percent: int = 85, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when 100 * |A and B| >= ``percent`` * |A or B| for their sets
    of distinct ``size``-word shingles; a text with fewer words has its whole
    sequence as its only shingle. ``component_id`` is the smallest document id
    that links reach, the document's own included.

    Null, empty and blank texts have no shingles and link with nothing. Equal
    rows are equal sets and therefore one group; rows that repeat an id with another
    text are compared as texts of their own. Rows without a document id are left out. Other columns are ignored. An empty table gives an empty result.
    Filters grow with the sets that may link, up to ``filter_bits``, a power of two.
    """
    steps = Steps(docs.sparkSession, "shingle-groups")
    rows = docs.select("doc_id", "text").filter("doc_id is not null")

    def text_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (shingle_set(text, size) for text in texts(batch.column("text")))

    parts = max(PARTS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_PER_PART)
    may_link = holder(steps.write(linkable_sets(rows, text_sets, percent, parts), "linkable"), filter_bits)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(text_sets(batch))
            ids = set_ids(sets)
            kept = may_link(ids) & np.array([len(found) > 0 for found in sets], dtype=bool)
            sizes = pa.array(map(len, sets), pa.int64())
            common = pa.array([found.view(np.int64) if keep else None for found, keep in zip(sets, kept, strict=True)], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(ids.view(np.int64), mask=~kept), common], names=["doc_id", "n", "id", "common"])

    described_docs = steps.write(rows.mapInArrow(described, "doc_id long, n long, id long, common array<long>"), "documents")
    candidates = described_docs.filter("id is not null")
    sets = steps.write(candidates.select("id", "n", "common").dropDuplicates(["id"]), "sets")
    labels = linked_components(sets, steps, percent, filter_bits)
    # Sets without any link are components of their own; one name for both kinds.
    named = candidates.groupBy("id").agg(F.min("doc_id").alias("first")).join(labels, "id", "left")
    named = steps.write(named.select("id", "first", F.coalesce("component_id", "id").alias("component")), "named")
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (
        described_docs.select("doc_id", "n", "id")
        .join(named.join(firsts, "component").select("id", "component_id"), "id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set; equal sets have equal numbers."""
    return np.frombuffer(b"".join(xxh3_64_digest(found.tobytes()) for found in sets), dtype=">u8").astype(np.uint64)


def linkable_sets(rows: DataFrame, text_sets: Callable[[pa.RecordBatch], Iterator[np.ndarray]], percent: int, parts: int) -> DataFrame:
    """``id`` of every set that may link with another, going by the shingles that it alone holds.

    Every second shingle, by its hash, goes to one of ``parts`` tasks, which
    sees all sets that hold it. Sets travel in blocks, so that a block's counts
    come back as one row from each part.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for found in text_sets(batch) if len(found)]
            if not sets:
                continue
            ids, sizes = set_ids(sets), np.array([len(found) for found in sets], dtype=np.uint32)
            hashes, places = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            chosen = hashes & np.uint64(1) == 0
            hashes, places = hashes[chosen], places[chosen]
            part = ((hashes & np.uint64(0xFFFFFFFF)) >> np.uint64(1)) % np.uint64(parts)
            order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint32), kind="stable")
            ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))[:-1]
            upper = np.split((hashes >> np.uint64(32)).astype(np.uint32)[order], ends)
            counts = [np.bincount(here, minlength=len(sets)).astype(np.uint32) for here in np.split(places[order], ends)]
            # The block's own description goes along with its first part.
            described = [[value.tobytes()] + [None] * (parts - 1) for value in (ids, sizes)]
            block = int.from_bytes(xxh3_64_digest(ids.tobytes()), signed=True)
            columns = [pa.array(range(parts), pa.int32()), pa.array([block] * parts, pa.int64())]
            columns += [pa.array(values, pa.binary()) for values in (*described, [c.tobytes() for c in counts], [u.tobytes() for u in upper])]
            yield pa.record_batch(columns, names=["part", "block", "ids", "sizes", "counts", "hashes"])

    def count_alone(part: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(value.as_buffer(), np.uint32) for value in part["hashes"]]
        every = np.sort(np.concatenate(hashes))
        shared = np.append(np.unique(every[1:][every[1:] == every[:-1]]), np.uint32(0xFFFFFFFF))
        alone = []
        for held, counts in zip(hashes, part["counts"], strict=True):
            ends = np.cumsum(np.frombuffer(counts.as_buffer(), np.uint32), dtype=np.int64)
            passed = np.append(0, np.cumsum(shared[np.searchsorted(shared, held)] != held))
            alone.append(np.diff(passed[ends], prepend=0).astype(np.uint32).tobytes())
        return part.select(["block", "ids", "sizes"]).append_column("alone", pa.array(alone, pa.binary()))

    def choose(block: pa.Table) -> pa.Table:
        ids, sizes = (np.frombuffer(block[name].drop_null()[0].as_buffer(), kind) for name, kind in (("ids", np.int64), ("sizes", np.uint32)))
        alone = sum(np.frombuffer(value.as_buffer(), np.uint32).astype(np.int64) for value in block["alone"])
        return pa.table({"id": ids[100 * (sizes - alone) >= percent * sizes.astype(np.int64)]})

    dealt = rows.mapInArrow(deal, "part int, block long, ids binary, sizes binary, counts binary, hashes binary")
    counted = dealt.groupBy("part").applyInArrow(count_alone, "block long, ids binary, sizes binary, alone binary")
    return counted.groupBy("block").applyInArrow(choose, "id long")


def filter_size(wanted: int, most: int) -> int:
    """A power of two of at least ``wanted`` bits, unless that is more than ``most``."""
    return min(most, 1 << max(16, wanted.bit_length()))


def holder(ids: DataFrame, most_bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """Tells, in any task, which numbers are among ``ids`` (id); a few others pass too."""
    bits = filter_size(BITS_PER_ID * ids.count(), most_bits)
    # Entered twice, each id counts as repeated.
    table = repeat_filter(ids, lambda batch: iter([np.repeat(_unsigned(batch.column("id")), 2)]), bits, 1)
    named = ids.sparkSession.sparkContext.broadcast(table)
    return lambda numbers: suspected(named.value, numbers, bits, 1)


def linked_components(sets: DataFrame, steps: Steps, percent: int, filter_bits: int) -> DataFrame:
    """``id, component_id`` of those distinct ``sets`` (id, n, common) that may have a link."""
    entries = steps.write(index_entries(sets, percent, filter_bits).withColumn("component_id", F.col("id")), "entries")
    labels = steps.write(entries.select("id", "component_id").distinct(), "labels")
    outlines = steps.write(sets.mapInArrow(_outlines, "id long, n long, alone long, parity binary"), "outlines")
    hubs = 1
    while True:
        unsettled = entries.groupBy("key").agg(
            F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.max("scans").alias("scanned"), F.min("n").alias("least")
        )
        # Written, so that the join below is not tied to this grouping and Spark can split a very long list.
        unsettled = steps.write(unsettled.filter("low < high and scanned").select("key", "least"), "unsettled")
        # A set stays in a list while another component is there and some set of the sizes there could link with it.
        partner = F.greatest("least", F.expr("n - alone"))
        lists = entries.join(unsettled, "key").filter(can_link(F.col("n"), F.expr("n - alone"), partner, percent))
        lists = steps.write(lists.select("key", "scans", *DESCRIPTION, "component_id"), "lists")
        if lists.isEmpty():
            return labels
        slot = F.pmod(F.xxhash64("id"), F.lit(hubs))
        best = F.min(F.struct("alone", "id", "n", "component_id", *SKETCH)).alias("hub")
        chosen = steps.write(lists.filter("scans").groupBy("key", slot.alias("slot")).agg(best).select("key", "hub"), "hubs")
        # Shingles that differ for certain: the unshared ones and those behind different bits of the sketches.
        flipped = sum((F.bit_count(F.col(part).bitwiseXOR(F.col(f"hub.{part}"))) for part in SKETCH), F.expr("alone + hub.alone"))
        most = F.least(F.expr("n - alone"), F.expr("hub.n - hub.alone"), F.floor((F.expr("n + hub.n") - flipped) / 2))
        pairs = (
            lists.join(chosen, "key")
            .filter(F.col("component_id") != F.col("hub.component_id"))
            .filter(can_link(F.col("n"), most, F.col("hub.n"), percent))
            .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))
            .distinct()
        )
        pairs = steps.write(likely(pairs, outlines, percent), "pairs")
        # Only the sets that pairs name take part, so that few arrays move in a round with few pairs.
        links = steps.write(linked(pairs, named_sets(sets, pairs, filter_bits), percent), "links")
        if not links.isEmpty():
            # What earlier links joined is in the labels; new links join whole components.
            known = labels.select("id", F.col("component_id").alias("label"))
            ends = links.join(known, links.a == known.id).select("b", F.col("label").alias("star")).join(known, F.col("b") == known.id)
            edges = ends.select("label", "star").unionByName(ends.select(F.col("star").alias("label"), "star"))
            tops = connected_components(edges.select("label"), edges, "label", "star").withColumnRenamed("component_id", "top")
            labels = known.join(tops, "label", "left").select("id", F.coalesce("top", "label").alias("component_id"))
            labels = steps.write(labels, "labels")
        rest = lists.drop("component_id").join(chosen.select("key", F.col("hub.id").alias("id")), ["key", "id"], "left_anti")
        entries = steps.write(rest.join(labels, "id"), "entries")
        hubs *= HUBS


def can_link(size: Column, overlap: Column, other: Column, percent: int) -> Column:
    """Whether sets of two sizes reach the similarity if ``overlap`` shingles are in both."""
    return 100 * overlap >= percent * (size + other - overlap)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set with the number of its unshared shingles and a parity sketch of the others, of n to 2 n bits."""
    for batch in batches:
        alone, parities = [], []
        for n, value in zip(batch.column("n").to_pylist(), batch.column("common"), strict=True):
            found = np.asarray(value.values).view(np.uint64)
            alone.append(n - len(found))
            parities.append(parity(found, 1 << max(6, n.bit_length())))
        columns = [batch.column("id"), batch.column("n"), pa.array(alone, pa.int64()), pa.array(parities, pa.binary())]
        yield pa.record_batch(columns, names=["id", "n", "alone", "parity"])


def parity(shingle_hashes: np.ndarray, bits: int) -> bytes:
    """For each of ``bits`` places, whether an odd number of shingles falls on it."""
    places = (shingle_hashes & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").tobytes()


def differing(one: bytes, other: bytes) -> int:
    """In how many bits two parity sketches differ once the longer is folded to the length of the shorter."""
    short, long = sorted((one, other), key=len)
    short, long = np.frombuffer(short, np.uint64), np.frombuffer(long, np.uint64)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)))).sum())


def likely(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without most of those that can't link: each bit that differs is a shingle that does."""

    @F.pandas_udf("long")
    def flipped(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([differing(*both) for both in zip(one, other, strict=True)], dtype="int64")

    a, b = (outlines.select(F.col("id").alias(side), F.struct("n", "alone", "parity").alias(f"of_{side}")) for side in ("a", "b"))
    differ = F.expr("of_a.alone + of_b.alone") + flipped("of_a.parity", "of_b.parity")
    most = F.floor((F.expr("of_a.n + of_b.n") - differ) / 2)
    return pairs.join(a, "a").join(b, "b").filter(can_link(F.col("of_a.n"), most, F.col("of_b.n"), percent)).select("a", "b")


def named_sets(sets: DataFrame, pairs: DataFrame, filter_bits: int) -> DataFrame:
    """The ``sets`` that ``pairs`` (a, b) name, and a few others; each task tells by a filter of their ids."""
    named = holder(pairs.select(F.explode(F.array("a", "b")).alias("id")), filter_bits)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(named(_unsigned(batch.column("id")))))

    return sets.mapInArrow(held, sets.schema)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("common").alias("common_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("common").alias("common_b"))
    both = F.size(F.array_intersect("common_a", "common_b"))
    return pairs.join(left, "a").join(right, "b").filter(can_link(F.col("n_a"), both, F.col("n_b"), percent)).select("a", "b")


def index_entries(sets: DataFrame, percent: int, filter_bits: int) -> DataFrame:
    """``key, scans`` and the ``DESCRIPTION`` of each set: the index keys of each set; linked sets share a key.

    Of two linked sets at least one ``scans`` the list of a shared key; the
    other may only be listed there. ``alone`` counts the shingles that no other
    of the ``sets`` holds.
    """
    context = sets.sparkSession.sparkContext

    def arrays(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.asarray(value.values).view(np.uint64) for value in column)

    occurrences = sets.agg(F.sum(F.size("common"))).first()[0] or 0
    filter_bits = filter_size(BITS_PER_HASH * occurrences, filter_bits)
    table = repeat_filter(sets.select("common"), lambda batch: arrays(batch.column("common")), filter_bits, 1)
    shared = context.broadcast(table)
    repeated = int(np.bitwise_count(np.frombuffer(table, dtype=np.uint64)).sum())
    boundary = largest_small_set(min(HUBS, occurrences / max(1, repeated)), percent)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for set_id, n, found in zip(batch.column("id").to_pylist(), batch.column("n").to_pylist(), arrays(batch.column("common")), strict=True):
                found = found[suspected(shared.value, found, filter_bits, 1)]
                alone = n - len(found)
                singles = prefix_length(n, percent) - alone
                if singles < 1 or 100 * n < percent * (n + 1):  # so small a set links only with its copies
                    continue
                keys, scans = found[:singles], np.full(singles, n > boundary)
                if n <= boundary:
                    if n < least_overlap(boundary + 1, percent):  # no larger set scans for it
                        keys, scans = keys[:0], scans[:0]
                    first, second = np.triu_indices(min(singles + 1, len(found)), 1)
                    pairs = shingles(np.stack((found[first], found[second]), 1).ravel(), 2)[::2]
                    keys, scans = np.concatenate((keys, pairs)), np.concatenate((scans, np.ones(len(pairs), dtype=bool)))
                values = (set_id, n, alone, *parity_sketch(found).tolist())
                out.append((keys.view(np.int64), scans, *(np.full(len(keys), value) for value in values)))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*out, strict=True)], names=["key", "scans", *DESCRIPTION])

    return sets.mapInArrow(entries, "key long, scans boolean, " + ", ".join(f"{name} long" for name in DESCRIPTION))


def parity_sketch(shingle_hashes: np.ndarray) -> np.ndarray:
    """256 bits in four numbers; each shingle flips one of them.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    odd = np.bincount((shingle_hashes >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def least_overlap(size: int, percent: int) -> int:
    """The fewest shingles a set of ``size`` shares with any set it links with."""
    return -(-size * percent // 100)


def prefix_length(size: int, percent: int) -> int:
    """How many of its first shingles a set needs so that linked sets share one of them."""
    return size - least_overlap(size, percent) + 1


def largest_small_set(list_length: float, percent: int) -> int:
    """The largest size at which pairs of prefix shingles are fewer rows than scanning one list for each."""
    size = 0
    while (prefix_length(size + 1, percent) + 1) / 2 <= list_length:
        size += 1
    return size
