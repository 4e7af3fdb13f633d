"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Vectors of length one with a cosine of at least ``s`` have a squared distance of at most
``2 - 2 s``.  Rotated and split into blocks of dimensions, such a pair must be close in some
block: within that block's share of the squared distance.  So each block is joined by range
on its own, and what comes near in any is verified on the whole vectors.  No pair is missed.

For a block's range join, a small tree splits the subspace into cells.  A vector lives in one
cell and also visits those within its range that are numbered lower, so that cells meet once.  Cells with many vectors are dealt out as
combinations of bounded parts.  A task holds whole vectors, so it verifies pairs itself and
returns, instead of pairs, how many links each vector has and which groups they form.  A pair
that is close in several blocks counts in the first.  To let all tasks agree on which that
is, distances within blocks are taken between whole numbers, where sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.components import connected_components
from weft.llm.neighbours import rotation, usable
from weft.llm.stored import stored

SCALE = 1 << 20  # whole numbers per unit of length
PART, STRIP = 1 << 15, 256
HOME, VISIT, OWN = 1, 2, 4  # in a task as one living in the cell, as a visitor, and as a visitor to its own cell


class Cells:
    """A subspace split at medians of its widest coordinates, into ``2 ** depth`` cells."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.coordinate, self.cut = np.zeros(2**depth, dtype=int), np.zeros(2**depth)
        at = np.ones(len(points), dtype=int)  # nodes are numbered from 1, node n has 2 n and 2 n + 1
        for node in range(1, 2**depth):
            inside = points[at == node]
            if len(inside):
                widest = inside.var(axis=0).argmax()
                self.coordinate[node], self.cut[node] = widest, np.median(inside[:, widest])
            below = at == node
            at[below] = 2 * node + (points[below, self.coordinate[node]] > self.cut[node])

    def visits(self, points: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Points, the cells they visit with the squared distance ``budget``, and whether they live there."""
        row, node, home = np.arange(len(points)), np.ones(len(points), dtype=int), np.ones(len(points), dtype=bool)
        away = np.zeros_like(points)  # how far a cell is from the point along each coordinate
        for _ in range(self.depth):
            along = self.coordinate[node]
            gap = points[row, along] - self.cut[node]
            far = away.copy()
            each = np.arange(len(row))
            far[each, along] = np.maximum(far[each, along], np.abs(gap))
            also = (far**2).sum(axis=1) <= budget
            row, home = np.append(row, row[also]), np.append(home, np.zeros(also.sum(), dtype=bool))
            node = np.append(2 * node + (gap > 0), (2 * node + (gap <= 0))[also])
            away = np.concatenate([away, far[also]])
        lower = node <= node[: len(points)][row]  # the first nodes are those that the points live in
        return row[lower], node[lower] - 2**self.depth, home[lower]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T


def _connected(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id of ``b`` that each row and each column of ``linked`` is connected to."""
    most = np.iinfo(np.int64).max
    while True:
        a = np.where(linked, b, most).min(axis=1)
        nearer = np.minimum(b, np.where(linked, a[:, None], most).min(axis=0))
        if (nearer == b).all():
            return a, b
        b = nearer


def _repeated(entries: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each entry ``e`` repeated ``times[e]`` times, and the number of each repeat from 0."""
    times = times[entries]
    return np.repeat(entries, times), np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)


class Subspaces:
    """Rotated blocks of dimensions with their budgets and cells, fitted on sample vectors."""

    def __init__(self, sample: np.ndarray, similarity: float, n_blocks: int, depth: int):
        self.similarity, self.turn = similarity, rotation(sample.shape[1])
        edges = np.linspace(0, sample.shape[1], min(n_blocks, sample.shape[1]) + 1).astype(int)
        self.blocks = [slice(a, b) for a, b in zip(edges, edges[1:])]
        turned = self.turned(self.unit(sample))
        spread = np.array([turned[:, block].var(axis=0).sum() + 1 for block in self.blocks])
        # A little more than the exact distance makes up for rounding to whole numbers.
        self.budgets = (2 - 2 * similarity + 1e-4) * SCALE**2 * spread / spread.sum()
        self.cells = [Cells(turned[:, block], depth) for block in self.blocks]

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        # Dividing by the largest component first keeps squares from overflowing.
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))

    def turned(self, unit: np.ndarray) -> np.ndarray:
        return np.rint(unit @ self.turn * SCALE)

    def visits(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block, vectors, cells they visit (numbered through all blocks), and whether they live there."""
        turned = self.turned(self.unit(vectors))
        for i, (block, budget, cells) in enumerate(zip(self.blocks, self.budgets, self.cells)):
            row, cell, home = cells.visits(turned[:, block], budget)
            yield row, cell + (i << cells.depth), home

    def links(self, i: int, homes: pd.DataFrame, visitors: pd.DataFrame, x: np.ndarray, y: np.ndarray) -> Iterator[tuple]:
        """Links found first in block ``i`` between vectors ``x`` of a cell and its visitors ``y``.

        Yields vectors with the number of rows linked to them, and with a vector of their group.
        """
        block, budget = self.blocks[i], self.budgets[i]
        unit, ids, sizes = self.unit(x), homes["g"].to_numpy(), homes["size"].to_numpy()
        asking, their_ids, their_sizes = self.unit(y), visitors["g"].to_numpy(), visitors["size"].to_numpy()
        elsewhere = visitors["role"].to_numpy() & OWN == 0
        turned, their_turned = self.turned(unit), self.turned(asking)
        # One product of single precision gives rough distances, which few pairs pass.
        part, their_part = (t[:, block] / SCALE for t in (turned, their_turned))
        square = lambda a: (a**2).sum(axis=1)
        rough = np.column_stack([part, np.ones(len(x)), square(part)]).astype("f4").T
        their_rough = np.column_stack([-2 * their_part, square(their_part), np.ones(len(y))]).astype("f4")
        for at in range(0, len(y), STRIP):
            near = their_rough[at : at + STRIP] @ rough <= budget / SCALE**2 + 1e-5
            rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(rows):
                continue
            near, rows = near[np.ix_(rows, columns)], rows + at
            near &= elsewhere[rows][:, None] | (their_ids[rows][:, None] > ids[columns])
            near &= asking[rows] @ unit[columns].T >= self.similarity
            for earlier in range(i + 1):
                if near.any():
                    b = self.blocks[earlier]
                    close = _squares(their_turned[rows, b], turned[columns, b]) <= self.budgets[earlier]
                    near &= close if earlier == i else ~close
            linking, linked = near.any(axis=1), near.any(axis=0)
            if linking.any():
                near, rows, columns = near[np.ix_(linking, linked)], rows[linking], columns[linked]
                a, b = their_ids[rows], ids[columns]
                yield a, a, near @ sizes[columns]
                yield b, b, their_sizes[rows] @ near
                of_a, of_b = _connected(near, a, b)
                yield a, of_a, np.zeros(len(a), dtype=np.int64)
                yield b, of_b, np.zeros(len(b), dtype=np.int64)


def near_duplicate_vectors(
    vectors: DataFrame,
    similarity: float = 0.95,
    n_blocks: int = 4,
    cell_rows: int = 16_384,
    sample: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows with a cosine of at least ``similarity`` are linked; ``n_links`` counts a row's links,
    ``component_id`` is the smallest id reachable by them, and ``kept`` rows have that id.  Equal
    vectors are compared once.  Vectors that are null, zero, of another length than most, or
    have a null or non-finite component have no links, nor do rows with a null id.  Cells are
    fitted on at most ``sample`` vectors chosen by a hash of their id; all rows are compared.
    No rows give none; other columns are ignored.
    """
    plain = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    number = "<f4" if plain == "array<float>" else "<f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(plain).alias("v"))
    rows = stored(rows.withColumn("v", F.when(usable("v") & F.col("vec_id").isNotNull(), F.col("v"))), "vectors")
    lengths = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    n_dims = lengths["n"]
    groups = rows.where(F.size("v") == n_dims).groupBy("v").agg(F.min("vec_id").alias("g"), F.count(F.lit(1)).alias("size"))
    groups = stored(groups.select("g", "size", "v"), "distinct-vectors")

    matrix = lambda column: np.stack(column.to_numpy()).astype(float)
    chosen = matrix(groups.orderBy(F.xxhash64("g"), "g").limit(sample).select("v").toPandas()["v"])
    depth = min(ceil(log2(max(1, groups.count() / cell_rows))), int(log2(max(1, len(chosen) / 20))))
    spaces = Subspaces(chosen, similarity, n_blocks, depth)
    n_cells = len(spaces.blocks) << depth

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, n_cells), dtype=np.int64)
        for f in frames:
            for _, cell, home in spaces.visits(matrix(f["v"])) if len(f) else ():
                found += np.bincount(cell[home], minlength=n_cells), np.bincount(cell, minlength=n_cells)
        yield pd.DataFrame({"cell": np.arange(n_cells), "homes": found[0], "visits": found[1]})

    counted = groups.select("v").mapInPandas(count, "cell int, homes long, visits long")
    counted = counted.groupBy("cell").agg(F.sum("homes").alias("homes"), F.sum("visits").alias("visits")).orderBy("cell").toPandas()
    home_parts, visit_parts = (np.maximum(1, -(-counted[c].to_numpy() // PART)) for c in ("homes", "visits"))
    tasks = home_parts * visit_parts
    first_task = tasks.cumsum() - tasks

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if not len(f):
                continue
            v = matrix(f["v"])
            data = np.array([row.tobytes() for row in v.astype(number)], dtype=object)
            mixed = (f["g"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for row, cell, home in spaces.visits(v):
                mine, theirs = mixed[row] % home_parts[cell], mixed[row] % visit_parts[cell]
                # A visitor meets every part of the cell, and a vector living there every part of the visitors.
                guest, host_part = _repeated(np.arange(len(row)), home_parts[cell])
                host, guest_part = _repeated(np.flatnonzero(home), visit_parts[cell])
                other = guest_part != theirs[host]  # where it meets its own part, it is there as a visitor already
                host, guest_part = host[other], guest_part[other]
                entry = np.append(guest, host)
                task = np.append(host_part * visit_parts[cell[guest]] + theirs[guest], mine[host] * visit_parts[cell[host]] + guest_part)
                role = np.append(VISIT + OWN * home[guest] + HOME * (home[guest] & (host_part == mine[guest])), np.full(len(host), HOME))
                source = row[entry]
                yield pd.DataFrame({
                    "task": first_task[cell[entry]] + task, "role": role, "g": f["g"].to_numpy()[source],
                    "size": f["size"].to_numpy()[source], "v": data[source],
                })

    def compare(key: tuple, f: pd.DataFrame) -> pd.DataFrame:
        block = (np.searchsorted(first_task, key[0], "right") - 1) >> depth
        v = np.frombuffer(b"".join(f["v"]), dtype=number).reshape(len(f), -1).astype(float)
        homes, visitors = (f["role"].to_numpy() & role > 0 for role in (HOME, VISIT))
        found = list(spaces.links(int(block), f[homes], f[visitors], v[homes], v[visitors]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else np.zeros((3, 0), dtype=np.int64)
        links = pd.DataFrame(dict(zip(("a", "b", "n"), columns)))
        return links.groupby(["a", "b"], as_index=False)["n"].sum()

    dealt = groups.mapInPandas(deal, "task int, role int, g long, size long, v binary")
    links = stored(dealt.groupBy("task").applyInPandas(compare, "a long, b long, n long"), "vector-links")
    counts = links.where("n > 0").groupBy(F.col("a").alias("g")).agg(F.sum("n").alias("links"))
    parts = connected_components(links.where("a != b")).withColumnRenamed("vertex", "g")

    copies = groups.where("size > 1").select("v", "size", F.col("g").alias("first"))
    own = rows.join(copies, "v", "left").select("vec_id", F.coalesce("first", "vec_id").alias("g"), F.coalesce("size", F.lit(1)).alias("size"))
    found = own.join(counts, "g", "left").join(parts, "g", "left")
    component = F.coalesce("component", "g")
    return found.select(
        "vec_id",
        (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
