"""Best-fit decreasing packing of tokenized documents into fixed-length sequences.

Documents longer than a sequence are cut into full sequences, their first piece taking
the remainder.  All pieces are then placed from longest to shortest, each into the open
sequence with the least room that still holds it.  Placement depends on lengths alone,
so it is decided from the number of pieces of each length -- at most one count per
length, however many documents there are -- and every piece finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.encoding import ID_BYTES, task_encoder
from weft.llm.stored import stored


class OpenSequences:
    """Open sequences by remaining room, under a segment tree over the rooms.

    Sequences are numbered, and those with equal room are kept as runs of consecutive
    numbers.  A tree node says whether any sequence below it is open, so the tightest
    fit is found in time logarithmic in the capacity.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, is_open: bool) -> None:
        node = room + self._leaves
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences numbered from ``first``, each with ``room`` left."""
        if room and count:
            self._runs.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length``; None if none does."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: what follows it starts above
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves

    def take(self, room: int) -> tuple[int, int]:
        """Remove and return one run ``(first, count)`` of sequences with ``room``."""
        first, count = self._runs[room].pop()
        if not self._runs[room]:
            self._mark(room, False)
        return first, count


def plan_best_fit(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place ``counts[length]`` pieces of each length, longest first, by best fit.

    Returns rows ``(length, first_rank, first_sequence, per_sequence, offset)`` -- the
    pieces of that length from that rank on go ``per_sequence`` to a sequence, starting
    at ``offset`` -- and the number of sequences.  Pieces of equal length are placed
    together: after one of them the same sequence is still the tightest as long as it
    has room, so it takes as many as fit before the next sequence is considered.
    """
    sequences, total, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, first = capacity, total
                count = -(-left // (capacity // length))
                total += count
            else:
                first, count = sequences.take(room)
            each = room // length
            plan.append((length, rank, first, each, capacity - room))
            filled = min(count, left // each)
            sequences.add(room - each * length, first, filled)
            placed = filled * each
            if filled < count:
                rest = left - placed
                if rest:
                    sequences.add(room - rest * length, first + filled, 1)
                    placed += rest
                sequences.add(room, first + filled + bool(rest), count - filled - bool(rest))
            rank, left = rank + placed, left - placed
    return plan, total


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def encode_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of ``docs(doc_id, text)``: where each starts in its document, its
    length and checksum, and its number among the task's pieces of that length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = task_encoder(definition, max_words=400_000), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], dtype="<u4").tobytes()
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                doc_ids = batch.column(0).slice(at, 256).to_pylist()
                rows = []
                for doc_id, ids in zip(doc_ids, encoder.encode(batch.column(1).slice(at, 256).to_pylist())):
                    ids += end
                    n = len(ids) // ID_BYTES
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        crc = zlib.crc32(memoryview(ids)[a * ID_BYTES : b * ID_BYTES])
                        rows.append((doc_id, piece, a, b - a, crc, part, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.mapInArrow(pieces, PIECES)


def pack_documents(
    docs: DataFrame,
    definition: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Every document becomes its token ids followed by ``end_id``; null and empty texts are
    that id alone.  Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Rows with a null or repeated id are packed like any other;
    other columns are not read, so their names cannot clash.  No documents give no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(encode_pieces(docs, definition, capacity, end_id), "packing-pieces")

    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    plan, _ = plan_best_fit(counts, capacity)
    rows = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)
    # Lengths and ranks in one sortable number: lengths fit far below 2**22 sequences' worth.
    keys = (rows[:, 0] << 42) + rows[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            length, rank = f["length"].to_numpy(), (f["before"] + f["nth"]).to_numpy()
            run = rows[np.searchsorted(keys, (length << 42) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            f = f.assign(sequence_id=run[:, 2] + nth // run[:, 3], offset=run[:, 4] + nth % run[:, 3] * length)
            yield f.drop(columns=["part", "nth", "before"])

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ranked = pieces.join(by_part, ["length", "part"]).select(*pieces.columns, "before")
    return ranked.mapInPandas(place, fields)
