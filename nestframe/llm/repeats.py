"""Find which 64-bit hashes were inserted more than once, with two Bloom filters.

Every task turns its hashes into bit positions, sends each position as two
bytes (at most twice per batch, however often it occurred) to the task that
owns that segment of the filters, and the owner keeps two bits for each
position: seen once, seen twice. Only the twice-seen filter comes back. Its
size is a fixed parameter, so it may be broadcast whatever the input; a filter
that is too small for its input reports more hashes as repeats than there are,
and never misses one. Callers treat a positive as a suspicion to confirm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 1 << 16
SEGMENTS_PER_TASK = 128  # 16 MB of memory
BATCH = 1 << 21


def bit_positions(hashes: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """``probes`` rows of positions below ``bits`` (a power of two) for each hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    rows = [(hashes + np.uint64(k) * step) & np.uint64(bits - 1) for k in range(probes)]
    return np.stack(rows).astype(np.uint32)


def _segments(positions: np.ndarray) -> pa.RecordBatch:
    """Sorted positions cut into one row for each segment; a position stays at most twice."""
    positions = np.sort(positions)
    positions = positions[np.concatenate((np.ones(2, dtype=bool), positions[2:] != positions[:-2]))[: len(positions)]]
    segment = positions >> np.uint32(16)
    starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    offsets = (positions & np.uint32(SEGMENT - 1)).astype("<u2")
    cuts = np.append(starts, len(positions)).astype(np.int32) * 2
    data = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(offsets)])
    return pa.record_batch([pa.array(segment[starts].astype(np.int32)), data], names=["segment", "offsets"])


def repeat_filter(
    rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, probes: int
) -> bytes:
    """The twice-seen filter over all arrays that ``hashes`` yields from ``rows``.

    Each array must hold a hash at most once; a hash counts as repeated when two
    arrays hold it. ``bits`` is a power of two of at least 65,536. The result
    has ``bits / 8`` bytes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for array in hashes(batch):
                waiting.append(bit_positions(array, bits, probes).ravel())
                held += waiting[-1].size
                if held >= BATCH:
                    yield _segments(np.concatenate(waiting))
                    waiting, held = [], 0
        if held:
            yield _segments(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                offsets = np.frombuffer(data.as_buffer(), dtype="<u2")
                if segment not in seen:
                    seen[segment] = (np.zeros(SEGMENT, dtype=bool), np.zeros(SEGMENT, dtype=bool))
                once, twice = seen[segment]
                twice[offsets[once[offsets]]] = True
                twice[offsets[1:][offsets[1:] == offsets[:-1]]] = True
                once[offsets] = True
        for segment, (_, twice) in seen.items():
            if twice.any():
                packed = np.packbits(twice, bitorder="little").tobytes()
                yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([packed], pa.binary())], names=["segment", "bits"])

    sent = rows.mapInArrow(send, "segment int, offsets binary")
    merged = sent.repartition(max(1, bits // SEGMENT // SEGMENTS_PER_TASK), "segment").mapInArrow(merge, "segment int, bits binary")
    out = bytearray(bits // 8)
    for row in merged.collect():
        start = row.segment * (SEGMENT // 8)
        out[start : start + SEGMENT // 8] = row.bits
    return bytes(out)


def suspected(filter_bytes: bytes, hashes: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """For each hash, whether the filter holds all of its positions."""
    table = np.frombuffer(filter_bytes, dtype=np.uint8)
    found = np.ones(len(hashes), dtype=bool)
    for row in bit_positions(hashes, bits, probes):
        found &= (table[row >> np.uint32(3)] >> (row & np.uint32(7)).astype(np.uint8)) & np.uint8(1) == 1
    return found
