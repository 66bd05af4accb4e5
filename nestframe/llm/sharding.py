"""Place rows on shards through a lookup table that shards fill in turn by preference.

Each shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns to claim the next slot on their list that is still free, so
all of them get the same number of slots (or one more), and when a shard goes,
few slots change hands between those that stay. A row's key hashes to a slot,
and a broadcast of the table gives the shard.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of the shard that claimed it. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    # Starting point and stride give each shard a permutation of all slots.
    following = [crc32(f"start {name}".encode()) % slots for name in shards]
    stride = [crc32(f"stride {name}".encode()) % (slots - 1) + 1 for name in shards]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[following[shard]] >= 0:
            following[shard] = (following[shard] + stride[shard]) % slots
        table[following[shard]] = shard
    return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and the name of their ``shard``.

    The shard depends on the key alone, so equal keys meet, and a null key has
    a shard as well. Columns already named ``slot`` or ``shard`` are replaced.
    An empty table stays empty.
    """
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    # One row for each slot: a fixed size, whatever the input.
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("__slot", "__owner"))
    table = table.select("__slot", F.element_at(names, F.col("__owner").cast("int") + 1).alias("__shard"))
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    placed = rows.withColumn("__at", slot).join(F.broadcast(table), F.col("__at") == F.col("__slot"))
    return placed.withColumns({"slot": F.col("__at"), "shard": F.col("__shard")}).drop("__at", "__slot", "__owner", "__shard")
