"""Expectation maximization for latent Dirichlet allocation over blocks of documents.

Every word of a document has a share in each topic, which follows from the topics of the
document and of the word elsewhere.  Both are counts that each iteration works out anew.
Documents are packed into blocks.  A task works out a whole block at once and sends only the
sums of its different words; those are added up over all blocks by ranges of words and sent
back to the blocks that have them.  No task and no driver holds all words or documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint_root

BLOCK = 1 << 21  # shares that are worked out at once: one for each topic and word of a document
RANGE = 1 << 20  # sums that are added up at once
CHECKPOINT_EVERY = 4  # iterations: plans that build on each other take ever longer to prepare
PACKED = "block long, random long, docs binary, words binary, doc binary, word binary, n binary"
COUNTS = "block long, part long, ids binary, counts binary, totals array<double>"


def random_numbers(state: int, n: int) -> tuple[np.ndarray, int]:
    """``n`` numbers from 0 to 1 as Java's generator draws them from ``state``, and its state after them."""
    times, plus = np.ones(1, "uint64"), np.zeros(1, "uint64")  # what 0, 1, 2... steps do to a state
    while len(times) <= 2 * n:
        more, add = times[-1:] * np.uint64(0x5DEECE66D), plus[-1:] * np.uint64(0x5DEECE66D) + np.uint64(11)
        times, plus = np.append(times, times * more), np.append(plus, times * add + plus)
    states = (times[: 2 * n + 1] * np.uint64(state) + plus[: 2 * n + 1]) & np.uint64((1 << 48) - 1)
    high, low = states[1::2] >> np.uint64(22), states[2::2] >> np.uint64(21)
    return ((high << np.uint64(27)) + low) / 2.0**53, int(states[-1])


def _cut(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Documents in parts of up to ``limit`` words, or one longer document."""
    held, size = [], 0
    for batch in batches:
        ends, at = np.cumsum(batch.column("indices").value_lengths().to_numpy()), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = int(np.searchsorted(ends, before + limit - size, "right"))
            to = to if held else max(to, at + 1)
            held.append(batch.slice(at, to - at))
            size += (ends[to - 1] if to else 0) - before
            if to < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            at = to
    if held:
        yield pa.Table.from_batches(held)


def _pack(k: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        random = (partition + seed ^ 0x5DEECE66D) & (1 << 48) - 1
        for i, part in enumerate(_cut(batches, max(1, BLOCK // k))):
            lists = part.combine_chunks()
            indices, n = (lists.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("indices", "values"))
            sizes = lists.column("indices").combine_chunks().value_lengths().to_numpy()
            doc, used = np.repeat(np.arange(len(sizes)), sizes), n != 0
            docs, doc = np.unique(doc[used], return_inverse=True)
            words, word = np.unique(indices[used], return_inverse=True)
            arrays = {
                "docs": lists.column("id").to_numpy()[docs], "words": words.astype("int64"),
                "doc": doc.astype("int32"), "word": word.astype("int32"), "n": n[used],
            }
            if len(docs):
                row = {"block": [(partition << 32) + i], "random": [random]} | {c: [a.tobytes()] for c, a in arrays.items()}
                yield pa.RecordBatch.from_pydict(row)
                random = random_numbers(random, k * len(doc))[1]

    return run


class _Block:
    """A row of packed documents: ``docs`` and ``words`` are the different ones, ``doc`` and ``word``
    the places there of each word of a document, and ``n`` how often it occurs."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, i: int = 0):
        self.number, self.random = rows.column("block")[i].as_py(), rows.column("random")[i].as_py()
        self.docs, self.words, self.doc, self.word, self.n = (
            np.frombuffer(rows.column(c)[i].as_buffer(), t)
            for c, t in (("docs", "int64"), ("words", "int64"), ("doc", "int32"), ("word", "int32"), ("n", "float64"))
        )

    def counts(self, shares: np.ndarray, width: int) -> dict[str, list]:
        """Each document's and word's sums of ``shares``, one row of them for each topic.  Words are
        parted into ranges of ``width`` numbers; the documents are a part of their own."""
        shares *= self.n / shares.sum(axis=0)
        by_doc, by_word = (np.stack([np.bincount(place, s) for s in shares]) for place in (self.doc, self.word))
        ranges = self.words // width
        starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        parts = [(-1 - self.number, self.docs, by_doc)]
        parts += [(int(ranges[a]), self.words[a:b], by_word[:, a:b]) for a, b in zip(starts, [*starts[1:], len(ranges)])]
        rows = [(self.number, part, ids.tobytes(), c.tobytes(), c.sum(axis=1).tolist()) for part, ids, c in parts]
        return dict(zip(("block", "part", "ids", "counts", "totals"), map(list, zip(*rows))))


def _added(part: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of a part, their counts in all blocks, and the place of every block's ids there."""
    ids = np.concatenate([np.frombuffer(x.as_buffer(), "int64") for x in part.column("ids")])
    counts = np.concatenate([np.frombuffer(x.as_buffer()).reshape(k, -1) for x in part.column("counts")], axis=1)
    known, place = np.unique(ids, return_inverse=True)
    return known, np.stack([np.bincount(place, c) for c in counts]), place


def topic_counts(documents: DataFrame, k: int, max_iter: int, seed: int, n_words: int) -> DataFrame:
    """``(id, counts)``: tokens per topic of each document, and of each word with the id ``-1 - index``.

    ``documents`` has ``id``, ``indices`` and ``values``: the numbers of its words, below ``n_words``, and how
    often they occur.  Priors and random start are those of Spark's LDA, so a seed gives the same topics.
    """
    checkpoint_root(documents.sparkSession)
    n_blocks = 1 + (documents.agg(F.sum(F.size("indices"))).first()[0] or 0) * k // BLOCK
    width = max(1, RANGE // n_blocks)
    schema = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary()), ("totals", pa.list_(pa.float64()))])
    blocks = documents.mapInArrow(_pack(k, seed), PACKED).repartition(2 * n_blocks, "block").persist(StorageLevel.MEMORY_AND_DISK)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _Block(batch, i)
                shares = random_numbers(block.random, k * len(block.n))[0].reshape(-1, k).T.copy()
                yield pa.RecordBatch.from_pydict(block.counts(shares, width), schema)

    def add(part: pa.Table) -> pa.Table:
        _, counts, place = _added(part, k)
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in part.column("ids")])
        sums = [counts[:, p].tobytes() for p in np.split(place, ends[:-1])]
        return part.select(["block", "part"]).append_column("counts", pa.array(sums, pa.binary()))

    def assign(totals: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(block: pa.Table, sums: pa.Table) -> pa.Table:
            parts = [np.frombuffer(x.as_buffer()).reshape(k, -1) for x in sums.sort_by("part").column("counts")]
            of_docs, of_words, block = parts[0] + 50 / k, np.concatenate(parts[1:], axis=1) + 0.1, _Block(block)
            of_words /= (totals + 0.1 * n_words)[:, None]
            return pa.Table.from_pydict(block.counts(of_docs[:, block.doc] * of_words[:, block.word], width), schema)

        return run

    def each(part: pa.Table) -> pa.Table:
        ids, counts, _ = _added(part, k)
        ids = ids if part.column("part")[0].as_py() < 0 else -1 - ids
        return pa.table({"id": ids, "counts": pa.FixedSizeListArray.from_arrays(counts.T.ravel(), k).cast(pa.list_(pa.float64()))})

    counts = blocks.mapInArrow(start, COUNTS).persist(StorageLevel.MEMORY_AND_DISK)
    for i in range(1, max_iter + 1):
        totals = np.array(counts.where("part >= 0").agg(*[F.sum(F.col("totals")[t]) for t in range(k)]).first(), float)
        sums = counts.repartition(2 * n_blocks, "part").groupBy("part").applyInArrow(add, "block long, part long, counts binary")
        following = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(assign(totals), COUNTS)
        following = following.persist(StorageLevel.MEMORY_AND_DISK)
        following.count()
        counts.unpersist()
        counts = following
        if i % CHECKPOINT_EVERY == 0:
            counts = following.checkpoint()
            following.unpersist()
    return counts.groupBy("part").applyInArrow(each, "id long, counts array<double>")
