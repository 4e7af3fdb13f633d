"""Consistent shard placement through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.  The
shards take turns, each claiming its most preferred free slot, until the table is full.
A document's hash picks a slot and with it the shard.  Shards get almost equal numbers of
slots, and adding or removing a shard moves few documents besides its own.  The table's
size is fixed, so it is broadcast, and each document is placed without a shuffle.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.stored import free_name

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it.

    ``size`` must be prime, so that every step visits all slots, and at least the number
    of shards.  Shards are known by name: their order in the list only breaks ties in
    whose turn it is, and repeated names are refused.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError(f"need between 1 and {size} shards with different names")
    if any(size % d == 0 for d in range(2, int(size**0.5) + 1)) or size < 2:
        raise ValueError(f"table size {size} is not prime")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = {i: xxhash.xxh64_intdigest(shards[i], seed=1) % size for i in turns}
    step = {i: xxhash.xxh64_intdigest(shards[i], seed=2) % (size - 1) + 1 if size > 2 else 1 for i in turns}
    table, free = [-1] * size, size
    while free:
        for i in turns[:free]:
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]] = i
            free -= 1
    return table


def place_documents(
    docs: DataFrame, shards: list[str], id_col: str = "doc_id", size: int = TABLE_SIZE,
    slot_name: str = "slot", shard_name: str = "shard",
) -> DataFrame:
    """``docs`` with the slot and the shard of every row, chosen by its id alone.

    Rows with equal ids share a shard, and so do all rows with a null id.  If ``docs`` has
    a column of a new name, the new one gets the first free name of ``slot_2``, ``slot_3``...
    """
    slot_name, shard_name = free_name(docs, slot_name), free_name(docs, shard_name)
    table = [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, size))]
    lookup = docs.sparkSession.createDataFrame(table, f"`{slot_name}` int, `{shard_name}` string")
    slot = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(size)).cast("int")
    placed = docs.withColumn(slot_name, slot).join(F.broadcast(lookup), slot_name, "left")
    return placed.select(*[docs[c] for c in docs.columns], slot_name, shard_name)
