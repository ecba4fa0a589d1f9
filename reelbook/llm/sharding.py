"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime number.  Shards take turns; each claims the first slot on its
list that is still free, until the table is full.  Slots are then spread
evenly, and when a shard is added or removed most slots keep their shard.

A document's key picks its slot, so placing it is one lookup in a broadcast
table whose size is a parameter, whatever the number of documents.

Rows with the same id go to the same shard.  Rows without an id are spread by
their text (null: one slot).  Input columns named ``slot`` or ``shard`` are
replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, and large against the number of shards, so that shares differ by under 1 %.
SLOTS = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not _is_prime(slots):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, at least one and no more than there are slots")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    first = [int.from_bytes(s[:8], "big") % slots for s in seeds]
    step = [int.from_bytes(s[8:16], "big") % (slots - 1) + 1 for s in seeds]
    turns = [0] * len(shards)
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while True:
                slot = (first[shard] + turns[shard] * step[shard]) % slots
                turns[shard] += 1
                if table[slot] < 0:
                    break
            table[slot] = shard
            free -= 1
            if not free:
                break
    return np.array(table)


def place(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with each row's ``slot`` and ``shard``."""
    names = np.array(shards, object)[fill_table(shards, slots)]
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame({"_slot": np.arange(slots), "shard": names}), "_slot long, shard string")
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id"))
    if "text" in docs.columns:
        key = key.otherwise(F.xxhash64("text"))
    key = F.coalesce(key, F.lit(0))
    keyed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("long"))
    return keyed.join(F.broadcast(table), F.col("slot") == F.col("_slot")).drop("_slot")


def shard_names(count: int) -> list[str]:
    """``shard-00000`` and so on."""
    return [f"shard-{i:05d}" for i in range(count)]
