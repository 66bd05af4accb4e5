"""Pack token sequences into as few fixed-length training sequences as possible, by minimum bin slack.

A bin is filled around the longest piece left with the combination of other
pieces that leaves the least slack, found by subset-sum dynamic programming on
a bitset of reachable fill levels. Only the lengths of pieces matter for that,
and there are at most ``capacity`` different lengths: the combinations are
planned from the count of pieces per length, and each is used as often as its
pieces last. The plan has at most a few combinations per length however large
the table is, and every piece then finds its place from its number among the
pieces of its length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestframe.session import Steps

CAPACITY = 1024
SEPARATOR = 2
NUMBERED_ROWS = 200_000  # rows of one length that one task numbers

# How the vocabulary splits text into words before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder looks back over a whole run of white space and fails on those of a million characters.
_LONG_RUN = re.compile(r"\s{100000}")


def byte_bpe(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library.

    It gives the same ids several times faster.
    """
    described = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    # The vocabulary writes each byte as a printable character: itself, or else the next one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids."""
    fast = byte_bpe(vocabulary)
    thorough = cache(lambda: Tokenizer.from_str(vocabulary))

    def encode(text: str) -> np.ndarray:
        if len(text) >= 100_000 and _LONG_RUN.search(text):
            return np.array(thorough().encode(text, add_special_tokens=False).ids)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """``doc_id, piece, start, length, tokens``: the token ids of each text, cut to ``capacity``.

    Every text ends with the ``separator`` id; a null or empty text is that id
    alone. The name of a special token in a text is that token, as the tokenizer
    has it. Only longer documents are cut; all their pieces but the first are
    full. ``tokens`` holds little-endian unsigned 32-bit ids. Other columns of
    ``docs`` are ignored; repeated rows are packed as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                bounds = [0, *range(first, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
                held += len(ids)
                if held > 1 << 22:
                    yield _pieces(rows)
                    rows, held = [], 0
            yield _pieces(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, tokens binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "tokens": pa.binary()}
    return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


def fullest(available: dict[int, int], room: int) -> list[int]:
    """The lengths (each at most as often as available) with the largest sum up to ``room``."""
    reach, steps = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((k for k in available if k <= room), reverse=True):
        copies, left = 1, min(available[length], room // length)
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & mask
            left -= copies
            copies *= 2
            if reach >> room:
                break
        if reach >> room:
            break
    level, chosen = reach.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> level & 1:
            chosen += [length] * copies
            level -= length * copies
    return chosen


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """How pieces are placed: for the pieces of a ``length`` numbered from ``first`` on,
    ``each`` of them go into one bin, from ``offset`` on, in bins from ``sequence`` on."""
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        combination = [longest, *fullest({k: v for k, v in rest.items() if v}, capacity - longest)]
        each = {length: combination.count(length) for length in combination}
        times = min(left[length] // n for length, n in each.items())
        offset = 0
        for length, n in each.items():
            rows.append((length, used[length], n, offset, sequence))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "offset", "sequence"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they go to and their ``offset`` in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns pass through. Sequences are filled without gaps from 0. An
    empty table gives an empty result. A length outside the range is an error.
    """
    steps = Steps(pieces.sparkSession, "packing")
    columns = pieces.columns
    pieces = steps.write(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    if counts and (min(counts) < 1 or max(counts) > capacity):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    placement = {length: rows.to_numpy() for length, rows in plan(counts, capacity).groupby("length")}
    placement = pieces.sparkSession.sparkContext.broadcast(placement)

    # Numbers within a length: by hash share first, so that one frequent length is numbered by many tasks.
    shares = max(1, sum(counts.values()) // NUMBERED_ROWS)
    # Only the lengths take part; tokens join their places at the end.
    numbered = pieces.select("__row", "doc_id", "piece", "length").withColumn("__share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    earlier = numbered.groupBy("length", "__share").count().withColumn("__before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    place_in_share = F.row_number().over(Window.partitionBy("length", "__share").orderBy("doc_id", "piece", "__row")) - 1
    numbered = numbered.withColumn("__number", place_in_share).join(earlier, ["length", "__share"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        for value, rows in number.groupby(length.to_numpy()).indices.items():
            table = placement.value[value]
            found = table[np.searchsorted(table[:, 1], number.to_numpy()[rows], side="right") - 1]
            within = number.to_numpy()[rows] - found[:, 1]
            out[rows, 0] = found[:, 4] + within // found[:, 2]
            out[rows, 1] = found[:, 3] + within % found[:, 2] * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("__place", place("length", F.col("__number") + F.col("__before"))).select("__row", "__place")
    return pieces.join(placed, "__row").select(*columns, "__place.sequence_id", "__place.offset")
