"""Assigning rows to shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table. The shards take turns, each claiming its first preferred slot that is
still free, until the table is full. Shards own nearly equal numbers of slots,
and when a shard is added or removed most slots keep their owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The place in ``shards`` of every slot's owner. ``size`` must be prime and above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("needs different shard names and a prime table size that is not below their number")
    marks = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(m[:8], "big") % size for m in marks]
    step = [int.from_bytes(m[8:16], "big") % (size - 1) + 1 for m in marks]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        owner[at[shard]] = shard
    return owner


def with_shard(docs: DataFrame, shards: Sequence[str], key: str | Sequence[str | Column] = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard``, the name of the shard that owns the hash of the key.

    The lookup table has ``size`` rows whatever the number of documents and is
    broadcast, so rows are placed without a shuffle. Rows with equal keys, null
    keys included, share a shard; choose a key with many values to keep shards even. An
    existing column ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    rows = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))]
    table = docs.sparkSession.createDataFrame(rows, "_slot long, shard string")
    keys = [key] if isinstance(key, str) else list(key)
    slot = F.pmod(F.xxhash64(*keys), F.lit(size))
    placed = docs.select(F.struct("*").alias("row"), slot.alias("_slot"))
    return placed.join(F.broadcast(table), "_slot").select("row.*", "shard")
