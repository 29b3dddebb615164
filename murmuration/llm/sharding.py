"""Placing rows on shards by a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its own.  The
shards take turns, each claiming the first free slot of its order, until the table is full,
so the shards' slot counts differ by one at most, and adding or removing a shard moves few
rows besides those it gains or loses.  The table's size depends on the number of shards
alone.  It is broadcast, and a row's key hashes to a slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
MOST_SLOTS = 1_000_003


def fill_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if not len(shards) <= slots <= MOST_SLOTS or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"slots must be a prime from the number of shards to {MOST_SLOTS}")
    digests = [hashlib.blake2b(s.encode(), digest_size=16).digest() for s in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 if slots > 2 else 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        s = turn % len(shards)
        while owner[place[s]] >= 0:
            place[s] = (place[s] + step[s]) % slots
        owner[place[s]] = s
    return owner


def assign_shards(df: DataFrame, keys: Sequence[str | Column], shards: Sequence[str],
                  slots: int = DEFAULT_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (the shard's name) to every row.

    Rows with equal keys, nulls included, share a slot.  Columns of ``df`` already called
    slot or shard are replaced.  An empty ``df`` gives an empty result.
    """
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*[F.lit(s) for s in shards])
    table = (df.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("_table_slot", "_owner"))
             .select("_table_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("_table_shard")))
    placed = (df.drop("slot", "shard")
              .withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")))
    return (placed.join(F.broadcast(table), placed["slot"] == table["_table_slot"])
            .withColumnRenamed("_table_shard", "shard").drop("_table_slot"))
