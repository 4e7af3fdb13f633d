"""Tokenizer alignment against a plain one that links tokens byte by byte.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from weft.llm import alignment
from weft.llm.encoding import read_definition

DEFINITION, MODEL = read_definition(), alignment.read_pieces()
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "a\n\tb\r\n", "▁x", "<|endoftext|> and </s>", "it's, don't. 3.5.,", "é́ x", "日本 語です", " x 　y",
    "ß İ ﬁ Ⅷ", "=" * 3000, "x" * 5000 + " end", "🙂🙂 ok", "Ünïcödé wörds, añd möre",
]


def plain_alignment(texts: list[str | None]) -> tuple[list[tuple], dict]:
    a_side, b_side = Tokenizer.from_str(DEFINITION), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    a_side.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_table(DEFINITION), alignment.piece_table(b_side)
    groups_of, docs_with = [], Counter()
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not b"".join(bytes_a[i] for i in a) == b"".join(bytes_b[i] for i in b) == (" " + text if text else "").encode():
            a, b = [], []
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((bytes_a, a), (bytes_b, b))]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, start = [], 0
        for end in common:
            groups.append(tuple([i for i, e in zip(ids, side) if start < e <= end] for ids, side in zip((a, b), ends)))
            start = end
        groups_of.append((len(a), len(b), groups))
        docs_with.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    most = defaultdict(int)
    for (x, _), n in docs_with.items():
        most[x] = max(most[x], n)
    rows = []
    for n_a, n_b, groups in groups_of:
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(n for (x, y), n in links.items() if docs_with[x, y] == most[x])
        total = sum(n * docs_with[pair] for pair, n in links.items())
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        rows.append((n_a, n_b, len(groups), sum(links.values()), best, total, digest))
    return rows, {(x, y): (n, n == most[x]) for (x, y), n in docs_with.items()}


def test_group_ends_are_the_common_ones():
    rng = random.Random(2)
    for _ in range(2000):
        n = rng.randint(1, 60)
        a = sorted({*rng.choices(range(1, n + 1), k=rng.randint(1, n)), n})
        b = [x for x in a if rng.random() < 0.9 or x == n] if rng.random() < 0.5 else sorted({*rng.choices(range(1, n + 1), k=n), n})
        common = sorted(set(a) & set(b))
        found = alignment.group_ends(np.array(a), np.array(b))
        assert [ends.tolist() for ends in found] == [[side.index(x) + 1 for x in common] for side in (a, b)]


def test_wide_groups_have_the_same_links(monkeypatch):
    rng = np.random.default_rng(4)
    ids, cuts = rng.integers(0, 5, (2, 60)), np.array([1, 4, 30, 60])
    found = []
    for limit in (4096, 8):
        monkeypatch.setattr(alignment, "WIDE_GROUP", limit)
        links = Counter()
        for *link, n in zip(*map(np.ndarray.tolist, alignment.linked_pairs(*ids, cuts, cuts))):
            links[tuple(link)] += n
        found.append(links)
    assert found[0] == found[1] and found[0].total() == 1 + 9 + 26**2 + 30**2


def test_alignment_equals_plain_one(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghiéß,", k=rng.randint(1, 9)))
    texts = ODD_TEXTS + [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(60)] + ["the same text."] * 3
    docs = spark.createDataFrame([(i % 70, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    rows, links = plain_alignment(texts)
    for part, chunk in ((1 << 21, 1 << 24), (700, 2000)):
        monkeypatch.setattr(alignment, "PART_BYTES", part)
        monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
        found, pairs = alignment.align_tokenizers(docs.coalesce(2), DEFINITION, MODEL)
        assert sorted(map(tuple, found.collect())) == sorted((i % 70, *r) for i, r in enumerate(rows))
        assert {(r["a"], r["b"]): (r["n_docs"], r["best"]) for r in pairs.collect()} == links
    assert alignment.align_tokenizers(docs.limit(0), DEFINITION, MODEL)[0].count() == 0


def test_more_texts_make_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PART_BYTES", 100)
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 200)
    docs = spark.createDataFrame([(i, f"some words of text {i} " * 12) for i in range(60)], "doc_id long, text string").coalesce(1)
    found, _ = alignment.align_tokenizers(docs, DEFINITION, MODEL)
    assert found.rdd.getNumPartitions() >= 30 and found.count() == 60
