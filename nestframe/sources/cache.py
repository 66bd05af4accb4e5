"""Keeping a frame that later queries read more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the queries run inside the block, and release it after.

    Results do not change; the frame is computed once instead of once per
    query. Partitions that do not fit in memory go to local disk, and a lost
    executor's partitions are recomputed from the plan.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
