"""Placement of rows into shards through a lookup table of prime size.

Every shard ranks all slots of the table in an order of its own. The shards
then take turns, each claiming its best free slot, until the table is full, so
every shard owns the same number of slots, give or take one. A row goes to the
owner of the slot that its key hashes to. When a shard joins or leaves, only
about its own share of the rows moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, so that every step visits every slot. At one
#: percent imbalance it serves up to about 650 shards.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot. The order in which shards
    are given does not matter to which of them gets a slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("give at least one shard, each once, and no more shards than slots")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: the number has to be a prime")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at, step = {}, {}
    for i in turns:
        digest = hashlib.sha256(shards[i].encode()).digest()
        at[i] = int.from_bytes(digest[:8], "big") % slots
        step[i] = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    owner = np.full(slots, -1, dtype=np.int32)
    free = slots
    while free:
        for i in turns[:free]:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
    return owner


def place_in_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, replacing columns of these names.

    Rows with equal keys share a shard; null keys share one too. Choose a key
    that is unique or nearly so, such as a document id, to keep shards even.
    The table that is broadcast has ``slots`` short rows, however many rows are
    placed, and nothing is shuffled. An empty input gives an empty result.
    """
    owner = slot_owners(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(s, shards[i]) for s, i in enumerate(owner.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return (rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")
            .select(*[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard"))
