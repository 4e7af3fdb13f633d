"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit for each of 64 votes that its word shingles take.  Two
documents are near copies if their fingerprints differ in at most ``radius`` bits.  To
find them, each fingerprint is filed under several masked copies of itself.  The masks are
built so that any ``radius`` differing bits are all hidden by at least one mask, so every
pair within the radius meets in some bucket: none is missed by chance.

Equal fingerprints are one entry from the start.  A bucket's entries are compared in one
task and yield only the links that span its groups.  Buckets beyond ``bucket_limit`` are
not compared but joined through the fingerprints halfway between their entries, which
takes a fixed number of rows per entry and finds the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.components import connected_components
from weft.llm.stored import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's lower-cased word shingles, repeats included.

    Only A-Z are lower-cased, and words end at ASCII white space.  Fewer words than a
    shingle has make one shingle; no words (or null) give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    shingles = [joined[a:b] for a, b in zip(starts, ends[shingle_words - 1 :])] or [joined]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 8192):
        octets = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides any given ``radius`` bits.

    Each bit gets a non-zero vector of ``radius + 1`` binary digits, and each non-zero
    vector of the same length makes a mask of the bits it isn't orthogonal to.  The
    vectors of ``radius`` bits cannot span the whole space, so some mask's vector is
    orthogonal to all of them and leaves those bits out.
    """
    vectors = range(1, 1 << (radius + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, v in enumerate(of_bit) if (v & mask).bit_count() % 2) for mask in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def group_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is linked to by steps of
    at most ``radius`` bits."""
    root, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier = np.array([first])
        while len(frontier) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for at in range(0, len(frontier), 64):
                far = np.bitwise_count(prints[frontier[at : at + 64], None] ^ prints[left][None, :])
                near |= (far <= radius).any(axis=0)
            frontier, left = left[near], left[~near]
            root[frontier] = first
    return root


def _links_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    """Links that span the groups of each bucket of ``entries(fingerprint, node)``."""

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for prints, nodes in zip(f["prints"], f["nodes"]):
                nodes, root = np.asarray(nodes), group_within(np.asarray(prints).view(np.uint64), radius)
                linked = np.flatnonzero(root != np.arange(len(root)))
                found.append(np.stack([nodes[linked], nodes[root[linked]]]))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
            yield pd.DataFrame({"a": a, "b": b})

    return buckets.mapInPandas(links, "a long, b long")


def _links_by_midpoints(entries: DataFrame, radius: int) -> DataFrame:
    """Links that span the groups of ``entries(fp, node)``, without comparing pairs.

    Two fingerprints are within the radius exactly if some value lies within its smaller
    half of one and its larger half of the other.  Every value's entries of the larger
    half are linked to one of the smaller half, if there is one.  Fingerprints are
    distinct, so a value has a bounded number of entries.
    """
    near = radius // 2

    def flipped(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = [(0, 0)]
        for n in range(1, radius - near + 1):
            flips += sorted({(m ^ (1 << i), n) for m, k in flips if k == n - 1 for i in range(BITS) if not m >> i & 1})
        masks, sizes = np.array([m for m, _ in flips], dtype=np.uint64), np.array([n for _, n in flips])
        for f in frames:
            for at in range(0, len(f), 256):
                part = f.iloc[at : at + 256]
                values = part["fp"].to_numpy().view(np.uint64)[:, None] ^ masks[None, :]
                yield pd.DataFrame(
                    {
                        "value": values.ravel().view(np.int64),
                        "node": np.repeat(part["node"].to_numpy(), len(masks)),
                        "close": np.tile(sizes <= near, len(part)),
                    }
                )

    around = entries.select("fp", "node").mapInPandas(flipped, "value long, node long, close boolean")
    met = around.groupBy("value").agg(
        F.min(F.when(F.col("close"), F.col("node"))).alias("b"), F.collect_set("node").alias("nodes")
    )
    met = met.where(F.col("b").isNotNull() & (F.size("nodes") > 1))
    return met.select(F.explode("nodes").alias("a"), "b").where("a != b").distinct()


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every document as a signed 64-bit integer."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(digest, "doc_id long, fp long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_limit: int = 20_000,
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest document id reachable.  Null and blank texts share fingerprint 0 and so form
    a group.  Rows with repeated ids are grouped each by its own text; rows with a null id are
    returned but never name a group.  Other columns are not read.  No documents give no rows.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    entries = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-entries")

    masked = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)])
    filed = entries.where("node is not null").select("fp", "node", F.posexplode(masked).alias("mask", "key"))
    shared = filed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(filed.join(shared, ["mask", "key"]), "simhash-buckets")

    lists = shared.where(F.col("n") <= bucket_limit).groupBy("mask", "key")
    lists = lists.agg(F.collect_list(F.struct("fp", "node")).alias("e"))
    links = _links_in_buckets(lists.select(F.col("e.fp").alias("prints"), F.col("e.node").alias("nodes")), radius)
    large = shared.where(F.col("n") > bucket_limit).select("fp", "node").distinct()
    links = links.unionByName(_links_by_midpoints(large, radius))

    groups = connected_components(links)
    named = entries.join(groups, entries["node"] == groups["vertex"], "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
