"""Stable placement of keys on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards take
turns, each claiming the first free slot in its order, until the table is full. Keys hash to slots, so
placement is one lookup in a small broadcast table. Shares are even to within one turn, and adding or
removing a shard moves few keys besides those that must move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime well above 100 times the number of shards keeps shares even to about a hundredth.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number of every slot. A mapping gives each shard's turns per round, at least 1."""
    turns = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not turns or len(turns) > size or min(turns.values()) < 1 or len(turns) < len(shards):
        raise ValueError("between 1 and `size` distinct shards are needed, each with 1 or more turns")
    if size < 3 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above 2")
    seeds = [hashlib.sha256(name.encode()).digest() for name in turns]
    start = [int.from_bytes(s[:8], "big") % size for s in seeds]
    skip = [int.from_bytes(s[8:16], "big") % (size - 1) + 1 for s in seeds]
    table, free = [-1] * size, size
    while True:
        for shard, count in enumerate(turns.values()):
            for _ in range(count):
                while table[start[shard]] >= 0:
                    start[shard] = (start[shard] + skip[shard]) % size
                table[start[shard]] = shard
                free -= 1
                if not free:
                    return np.array(table, np.int32)


def place(rows: DataFrame, shards: Sequence[str] | Mapping[str, int], *, key: str = "doc_id",
          size: int = TABLE_SIZE) -> DataFrame:
    """``key``, ``slot`` and ``shard`` of every row.

    Equal keys share a shard, null keys too; a single key with many rows therefore fills one shard, so
    rows should be placed by a fine key such as the document id. The broadcast table has ``size`` rows.
    """
    spark, names = rows.sparkSession, list(shards)
    table = fill_table(shards, size)
    lookup = spark.createDataFrame([(i, names[s]) for i, s in enumerate(table.tolist())], "slot int, shard string")
    hashed = rows.select(F.col(key).alias("_key"), F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int").alias("slot"))
    return hashed.join(F.broadcast(lookup), "slot", "left").select(F.col("_key").alias(key), "slot", "shard")
