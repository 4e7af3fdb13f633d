"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text.  Where both cut, a group of tokens ends, and all
tokens of one group are linked with each other.  How many documents link a pair of ids tells
which ids stand for the same text in general.

Most tokens match one to one, so the ends of both token sequences agree over long stretches
once they are shifted against each other by the right number of tokens.  Stretches are
jumped by comparing slices of doubling length; only at the next difference are single tokens
stepped through, up to the next common end, which also gives the new shift.

The pairs of all documents would be many times larger than their texts.  So documents are
taken in chunks; each chunk's different pairs are counted once and get the corpus-wide
counts back as one list, which its documents refer to.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm.encoding import TextEncoder
from weft.llm.stored import stored

PART_BYTES, CHUNK_BYTES = 1 << 20, 1 << 23  # texts aligned at once, and counted together
CHUNKS_PER_FILE = 4
WIDE_GROUP = 4096
MAX_WORDS = 300_000  # kept by each encoder
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model; by default ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def byte_level_table(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level BPE."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return table


def piece_table(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model; U+2581 stands for a space."""
    ids = range(pieces.get_piece_size())
    text = lambda i: pieces.id_to_piece(i)
    return [bytes([int(text(i)[3:-1], 16)]) if pieces.is_byte(i) else text(i).replace("▁", " ").encode() for i in ids]


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side come before the end of each group.

    ``a`` and ``b`` are the byte offsets at which tokens end, the last ones equal.
    """
    raw_a, raw_b = a.astype("<i8").tobytes(), b.astype("<i8").tobytes()
    ends_a, ends_b = memoryview(raw_a).cast("q"), memoryview(raw_b).cast("q")
    n, i, j, size = len(a), 0, 0, 8
    stretches: list[tuple[int, int, int]] = []  # ends of the first group, and number of groups
    while i < n:
        at, to, width = i * size, j * size, size
        limit = len(raw_a)
        while at < limit and raw_a[at : at + width] == raw_b[to : to + width]:
            at, to, width = at + width, to + width, width * 2
        while width > size:
            width //= 2
            if at < limit and raw_a[at : at + width] == raw_b[to : to + width]:
                at, to = at + width, to + width
        run = min(at // size, n) - i
        if run:
            stretches.append((i + 1, j + 1, run))
            i, j = i + run, j + run
        if i < n:
            x, y = ends_a[i], ends_b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = ends_a[i]
                else:
                    j += 1
                    y = ends_b[j]
            i, j = i + 1, j + 1
            stretches.append((i, j, 1))
    first_a, first_b, runs = np.array(stretches, dtype=np.int64).reshape(-1, 3).T
    step = np.arange(runs.sum()) - np.repeat(runs.cumsum() - runs, runs)
    return np.repeat(first_a, runs) + step, np.repeat(first_b, runs) + step


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups, ids on both sides and number of the links within groups.

    A very wide group's repeated ids are taken together, so it needs no row for each link.
    """
    from_a, from_b = np.append(0, cuts_a[:-1]), np.append(0, cuts_b[:-1])
    size_b = cuts_b - from_b
    links = (cuts_a - from_a) * size_b
    wide = np.flatnonzero(links > WIDE_GROUP)
    rows = np.where(links > WIDE_GROUP, 0, links)
    group = np.repeat(np.arange(len(links)), rows)
    nth = np.arange(len(group)) - np.repeat(rows.cumsum() - rows, rows)
    a, b = ids_a[from_a[group] + nth // size_b[group]], ids_b[from_b[group] + nth % size_b[group]]
    found = [(group, a, b, np.ones(len(group), dtype=np.int64))]
    for g in wide:
        (x, times_x), (y, times_y) = (
            np.unique(ids[start:end], return_counts=True)
            for ids, start, end in ((ids_a, from_a[g], cuts_a[g]), (ids_b, from_b[g], cuts_b[g]))
        )
        found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(times_x, times_y).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found))


def merged(texts: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different pairs in order, with how often they occur in it."""
    order = np.lexsort((pairs, texts))
    texts, pairs, times = texts[order], pairs[order], times[order]
    new = np.flatnonzero(np.append(True, (np.diff(texts) != 0) | (np.diff(pairs) != 0)))
    return texts[new].astype(np.int32), pairs[new], np.add.reduceat(times, new).astype(np.int32)


class PieceEncoder:
    """Ids of a sentencepiece model, as little-endian unsigned 32-bit numbers in bytes.

    If no piece holds a space behind another character, none crosses the start of a word, and
    each word is encoded once.  Texts with other than single spaces between words are encoded
    whole.
    """

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor, max_words: int = MAX_WORDS):
        self._pieces, self._max_words = pieces, max_words
        self._words: dict[str, bytes] = {}
        names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
        self._by_word = not any("▁" in name.lstrip("▁") for name in names)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self._pieces.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._words) > self._max_words:
            self._words.clear()
        cut = [text.split(" ") for text in texts]
        cut = [words if self._by_word and all(words) and "▁" not in text else None for text, words in zip(texts, cut)]
        new = sorted(set().union(*filter(None, cut)).difference(self._words))
        self._words.update(zip(new, self._ids(new)))
        whole = iter(self._ids([text for text, words in zip(texts, cut) if words is None]))
        return [next(whole) if words is None else b"".join(map(self._words.__getitem__, words)) for words in cut]


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.encoder = TextEncoder(definition, MAX_WORDS, plain_specials=True)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = PieceEncoder(pieces)
        self.bytes_a, self.bytes_b = byte_level_table(definition), piece_table(pieces)
        self.length_a, self.length_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.width = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [f"{i}{end}".encode() for end in ",|;" for i in range(self.width)]

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's figures and digest, then texts, their different pairs, and how often they are linked."""
        spaced = [" " + t if t else None for t in texts]
        used = [i for i, t in enumerate(spaced) if t]
        ids_a, ids_b = (
            [np.frombuffer(ids, dtype="<u4").astype(np.int64) for ids in encoder.encode([source[i] for i in used])]
            for encoder, source in ((self.encoder, spaced), (self.pieces, texts))
        )
        same = [
            b"".join(map(self.bytes_a.__getitem__, a.tolist())) == b"".join(map(self.bytes_b.__getitem__, b.tolist())) == spaced[i].encode()
            for i, a, b in zip(used, ids_a, ids_b)
        ]
        used, ids_a, ids_b = ([x for x, ok in zip(column, same) if ok] for column in (used, ids_a, ids_b))
        figures = [(0, 0, 0, 0, "")] * len(texts)
        if not used:
            return figures, *(np.zeros(0, dtype=t) for t in (np.int32, np.int64, np.int32))
        ends = [np.cumsum([len(x) for x in side]) for side in (ids_a, ids_b)]
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        # The texts are aligned as one: both sides end together at the end of each.
        cuts_a, cuts_b = group_ends(self.length_a[a].cumsum(), self.length_b[b].cumsum())
        group, x, y, times = linked_pairs(a, b, cuts_a, cuts_b)
        last_groups = np.searchsorted(cuts_a, ends[0]) + 1
        text_of = np.repeat(np.arange(len(used)), np.diff(last_groups, prepend=0))
        links = np.bincount(text_of[group], times, minlength=len(used)).astype(np.int64)

        # All ids in the order of their groups, each with the sign that follows it.
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = a
        order[np.arange(len(b)) + np.repeat(cuts_a, sizes_b)] = b
        order[cuts_a + cuts_b - sizes_b - 1] += self.width
        order[cuts_a + cuts_b - 1] += 2 * self.width
        starts = np.append(0, ends[0] + ends[1])
        n_groups = np.diff(last_groups, prepend=0)
        for k, i in enumerate(used):
            written = b"".join(map(self.names.__getitem__, order[starts[k] : starts[k + 1]].tolist()))
            digest = hashlib.sha256(written[:-1]).hexdigest()
            figures[i] = (len(ids_a[k]), len(ids_b[k]), int(n_groups[k]), int(links[k]), digest)
        return figures, *merged(np.array(used)[text_of[group]], x * self.width + y, times)


def _parts(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list, list]]:
    """Ids and texts in parts of up to ``limit`` characters, or one longer text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if texts and size + len(text or "") > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
    if texts:
        yield ids, texts


def _list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _chunk(index: int, docs: list[tuple], texts: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """One row: the documents, their pairs as steps through the chunk's pairs, and those."""
    known, place, n_docs = np.unique(pairs, return_inverse=True, return_counts=True)
    sizes = np.bincount(texts, minlength=len(docs))
    steps = np.diff(place, prepend=0)
    first = (sizes.cumsum() - sizes)[sizes > 0]
    steps[first] = place[first]
    columns = [pa.array(c) for c in zip(*docs)]
    names = ["doc_id", *FIGURES, "groups_sha256"]
    columns[0] = columns[0].cast(pa.int64())
    one = lambda values: _list_array(values, np.array([len(values)]))
    rows = {"chunk": pa.array([(TaskContext.get().partitionId() << 32) + index])}
    rows |= {name: pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), c) for name, c in zip(names, columns)}
    rows |= {"n_pairs": one(sizes), "steps": one(steps.astype(np.int32)), "times": one(times)}
    rows |= {"pairs": one(known), "pair_docs": one(n_docs)}
    return pa.RecordBatch.from_pydict(rows)


CHUNK = (
    "chunk long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in FIGURES)
    + ", groups_sha256 array<string>, n_pairs array<long>, steps array<int>, times array<int>, pairs array<long>, pair_docs array<long>"
)


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents with figures of their alignment, and the id pairs that the corpus links.

    ``definition`` is a byte-level BPE's JSON (side a), ``model`` a sentencepiece model (side b)
    that puts a space before each text; side a gets it too.  Special tokens' strings are text.

    Documents: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose pair is
    in as many documents as any pair with that id of side a), ``count_sum`` (documents of each
    link's pair, summed), ``groups_sha256`` of ``a1,a2|b1;a3|b2...``.  Null and empty texts, and
    those that a tokenizer changes, have zeros and an empty digest.  Every row gets one, also
    with a repeated or null id; other columns are ignored; no rows give none.

    Pairs: ``a, b, n_docs, best``.
    """
    width = max(Tokenizer.from_str(definition).get_vocab_size(), sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, index, rows, found, size = Aligner(definition, model), 0, [], [], 0
        assert aligner.width == width
        for ids, texts in _parts(batches, PART_BYTES):
            figures, text, pairs, times = aligner.align(texts)
            found.append((text + len(rows), pairs, times))
            rows += [(i, *f) for i, f in zip(ids, figures)]
            size += sum(len(t or "") for t in texts)
            if size > CHUNK_BYTES:
                yield _chunk(index, rows, *map(np.concatenate, zip(*found)))
                index, rows, found, size = index + 1, [], [], 0
        if rows:
            yield _chunk(index, rows, *map(np.concatenate, zip(*found)))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    table = stored(texts.mapInArrow(chunks, CHUNK), "aligned-chunks", CHUNKS_PER_FILE)
    # Chunks are large rows: a task gets one or a few of them, however many there are.
    parts = max(1, table.count())

    counts = table.select(F.inline(F.arrays_zip("pairs", "pair_docs"))).groupBy("pairs").agg(F.sum("pair_docs").alias("n"))
    counts = stored(counts, "pair-counts").withColumn("a", F.expr(f"pairs div {width}"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # one row for each id of side a
    counts = counts.join(F.broadcast(most), "a").select("pairs", "a", "n", (F.col("n") == F.col("most")).alias("best"))

    # A pair's count, times two, plus one for a best one.
    each = table.select("chunk", F.posexplode("pairs").alias("at", "pairs"))
    value = (F.col("n") * 2 + F.col("best").cast("long")).alias("value")
    looked = each.join(counts, "pairs").select("chunk", "at", value).repartition(parts, "chunk").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("found"))
    looked = looked.select("chunk", F.col("found.value").alias("value"))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                get = lambda name: batch.column(name)[r].values
                sizes, steps, times = (get(c).to_numpy() for c in ("n_pairs", "steps", "times"))
                value = get("value").to_numpy() if batch.column("value")[r].is_valid else np.zeros(0, dtype=np.int64)
                walked, starts = np.cumsum(steps, dtype=np.int64), sizes.cumsum() - sizes
                before = np.append(0, walked)[starts]  # steps start anew in each document
                of = np.repeat(np.arange(len(sizes)), sizes)
                value = value[walked - before[of]]
                sums = [np.zeros(len(sizes), dtype=np.int64) for _ in range(2)]
                np.add.at(sums[0], of, times * (value & 1))
                np.add.at(sums[1], of, times * (value >> 1))
                columns = [get(c) for c in ("doc_id", *FIGURES)] + [pa.array(s) for s in sums] + [get("groups_sha256")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"])

    slim = table.drop("pairs", "pair_docs").repartition(parts, "chunk").join(looked, "chunk", "left")
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in [*FIGURES, "n_best", "count_sum"]) + ", groups_sha256 string"
    pairs = counts.select("a", F.expr(f"pairs % {width}").alias("b"), F.col("n").alias("n_docs"), "best")
    return slim.mapInArrow(figures, schema), pairs
