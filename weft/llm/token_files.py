"""Token-id tables stored as compressed planes of fixed-size blocks.

A corpus' token ids, in the order of its documents, are cut into blocks of equal size.
Within a block, the ids' lowest bytes (or bits) are stored together, then the next ones,
and so on.  Such planes hold alike values, so zstandard compresses each one better than
the ids as they come; planes above the largest id are left out.  Every block keeps an
index of the documents in it, so that a reader finds a document without decoding others.
Blocks are rows of a Parquet table, which Spark writes atomically and readers can filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.encoding import ID_BYTES, task_encoder

BLOCK_IDS = 1 << 16
BLOCKS = (
    "part int, block int, n_ids int, planes array<binary>, "
    "doc_nos array<long>, doc_ids array<long>, doc_lengths array<int>"
)
_ARROW_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("n_ids", pa.int32()),
        ("planes", pa.list_(pa.binary())),
        ("doc_nos", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int32())),
    ]
)


def to_planes(ids: np.ndarray, unit: str = "byte", level: int = 3) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids, lowest byte or bit first."""
    matrix = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, ID_BYTES)
    if unit == "bit":
        planes = np.packbits(np.unpackbits(matrix, axis=1, bitorder="little").T, axis=1, bitorder="little")
    else:
        planes = np.ascontiguousarray(matrix.T)
    used = int(np.flatnonzero(planes.any(axis=1)).max(initial=-1)) + 1
    compressor = zstandard.ZstdCompressor(level=level)
    return [compressor.compress(plane.tobytes()) for plane in planes[:used]]


def from_planes(planes: list[bytes], n_ids: int, unit: str = "byte") -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    decompressor = zstandard.ZstdDecompressor()
    width = -(-n_ids // 8) if unit == "bit" else n_ids
    matrix = np.zeros((8 * ID_BYTES if unit == "bit" else ID_BYTES, width), dtype=np.uint8)
    for i, plane in enumerate(planes):
        matrix[i] = np.frombuffer(decompressor.decompress(plane), dtype=np.uint8)
    if unit == "bit":
        bits = np.unpackbits(matrix, axis=1, bitorder="little", count=n_ids)
        matrix = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(matrix.T).view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame,
    path: str,
    definition: str,
    end_id: int = 0,
    unit: str = "byte",
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode documents and write their ids below ``path`` in ascending order of id.

    ``end_id`` follows every document; null and empty texts are that id alone.  Rows with
    a null id come first, rows with equal ids follow one another.  Other columns are not
    read.  No documents give an empty table.
    """
    if unit not in ("byte", "bit"):
        raise ValueError(f"unit must be 'byte' or 'bit', not {unit!r}")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = task_encoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        size, block, doc_no = block_ids * ID_BYTES, 0, 0
        held, inside = bytearray(), []

        def row(data: bytes, documents: list) -> pa.RecordBatch:
            planes = to_planes(np.frombuffer(data, dtype="<u4"), unit)
            nos, ids, lengths = (list(c) for c in zip(*documents))
            values = [part, block, len(data) // ID_BYTES, planes, nos, ids, lengths]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _ARROW_BLOCKS)], schema=_ARROW_BLOCKS)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                doc_ids = batch.column(0).slice(at, 256).to_pylist()
                for doc_id, ids in zip(doc_ids, encoder.encode(batch.column(1).slice(at, 256).to_pylist())):
                    ids += end
                    taken = 0
                    while taken < len(ids):
                        step = min(len(ids) - taken, size - len(held))
                        held += ids[taken : taken + step]
                        inside.append((doc_no, doc_id, step // ID_BYTES))
                        taken += step
                        if len(held) == size:
                            yield row(bytes(held), inside)
                            held, inside, block = bytearray(), [], block + 1
                    doc_no += 1
        if held:
            yield row(bytes(held), inside)

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, each with the number of ids in the blocks before it (``first``)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"), F.max("n_ids").alias("block_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written file
    parts = parts.select("part", "block_ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    first = F.col("before") + F.col("block").cast("long") * F.col("block_ids")
    return blocks.join(parts, "part").select(*blocks.columns, first.alias("first"))


def document_checksums(spark: SparkSession, path: str, unit: str = "byte") -> DataFrame:
    """Read token files back and describe each document by what they hold.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    """

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for b in f.itertuples(index=False):
                data = memoryview(from_planes(list(b.planes), b.n_ids, unit).tobytes())
                cuts = np.concatenate([[0], np.cumsum(b.doc_lengths, dtype=np.int64)])
                crcs = [zlib.crc32(data[x * ID_BYTES : y * ID_BYTES]) for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pd.DataFrame(
                    {
                        "part": b.part,
                        "doc_no": b.doc_nos,
                        "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                        "start": b.first + cuts[:-1],
                        "n": b.doc_lengths,
                        "crc": crcs,
                    }
                )

    @F.pandas_udf("long")
    def joined_crc(lengths: pd.Series, crcs: pd.Series) -> pd.Series:
        def join(ns, parts) -> int:
            whole = 0
            for n, crc in zip(ns, parts):
                if whole:  # checksums are linear: carry the former one over n ids of zeros
                    zeros = bytes(int(n) * ID_BYTES)
                    crc = int(crc) ^ zlib.crc32(zeros, whole) ^ zlib.crc32(zeros)
                whole = int(crc)
            return whole

        return pd.Series([join(n, c) for n, c in zip(lengths, crcs)], dtype="int64")

    rows = read_blocks(spark, path).mapInPandas(
        segments, "part int, doc_no long, doc_id long, start long, n long, crc long"
    )
    found = rows.groupBy("part", "doc_no").agg(
        F.first("doc_id").alias("doc_id"),
        F.sort_array(F.collect_list(F.struct("start", "n", "crc"))).alias("s"),
    )
    return found.select(
        "doc_id",
        F.col("s")[0]["start"].alias("start"),
        F.aggregate("s", F.lit(0).cast("long"), lambda total, s: total + s["n"]).alias("n_tokens"),
        joined_crc(F.col("s.n"), F.col("s.crc")).alias("ids_crc32"),
    )
