"""The corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from weft.llm import (
    components, encoding, licenses, line_dedup, mixing, neighbours, packing, quality, sharding, simhash, token_files, toxicity,
)

DOCS = "doc_id long, text string"
DEFINITION = encoding.read_definition()
TOKENIZER = Tokenizer.from_str(DEFINITION)
ODD_TEXTS = [None, "", " ", "\n", "a", "a  b", " a b ", "a\n b", "x\n <|endoftext|> b", "it's, don't. 3.5.,", "é́  x y", "日本 語"]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@cache
def token_bytes(text: str | None, end: int) -> bytes:
    ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def mixed(spark):
    """Odd texts, one very long text, repeated rows and columns with clashing names."""
    texts = [*ODD_TEXTS, " ".join(words(1, 30_000)), *[" ".join(words(2, 40))] * 3]
    texts += [" ".join(words(i, 5 + 13 * i)) for i in range(3, 40)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS + ", part string, length int")


def test_encoder_equals_library():
    encoder = encoding.TextEncoder(DEFINITION)
    texts = [*ODD_TEXTS, " ".join(words(1, 500))]
    assert encoder.encode(texts) == [token_bytes(t, 0)[:-4] for t in texts]


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_token_planes_round_trip(unit):
    for ids in ([], [0], [0, 0, 0], [50_256, 1, 2**32 - 1], list(range(1000))):
        ids = np.array(ids, dtype="<u4")
        assert token_files.from_planes(token_files.to_planes(ids, unit), len(ids), unit).tolist() == ids.tolist()


def test_token_files_round_trip(spark, mixed, tmp_path):
    token_files.write_token_files(mixed, str(tmp_path / "ids"), DEFINITION, block_ids=1000)
    found = token_files.document_checksums(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for got, row in zip(found, mixed.orderBy("doc_id").collect(), strict=True):
        data = token_bytes(row["text"], 0)
        assert tuple(got) == (row["doc_id"], start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4


def test_packing_is_gapless_and_whole(spark, mixed):
    pieces = packing.pack_documents(mixed, DEFINITION, capacity=256).collect()
    texts, sequences = {r["doc_id"]: r["text"] for r in mixed.collect()}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        data = token_bytes(texts[p["doc_id"]], 2)[4 * p["start"] : 4 * (p["start"] + p["length"])]
        assert zlib.crc32(data) == p["ids_crc32"] and len(data) == 4 * p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(len(token_bytes(t, 2)) // 4 for t in texts.values())
    assert sum(p["length"] for p in pieces) == total and len(sequences) <= total / 256 * 1.05 + 1
    assert packing.pack_documents(mixed.limit(0), DEFINITION).count() == 0


def test_best_fit_places_like_one_by_one():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(1, 40)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 60))), reverse=True)
        rooms: list[int] = []
        for length in lengths:
            fitting = [r for r in rooms if r >= length]
            room = min(fitting) if fitting else capacity
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
        counts = {n: lengths.count(n) for n in set(lengths)}
        assert packing.plan_best_fit(counts, capacity)[1] == len(rooms)


def test_covering_masks_hide_all_triples():
    masks = simhash.covering_masks(3)
    for a in range(64):
        for b in range(a + 1, 64):
            free = [m for m in masks if not m >> a & 1 and not m >> b & 1]
            hidden = 0
            for m in free:
                hidden |= ~m
            assert hidden & (2**64 - 1) == 2**64 - 1


@pytest.mark.parametrize("bucket_limit", [20_000, 2])
def test_near_duplicates_equal_brute_force(spark, bucket_limit):
    base = words(5, 120)
    texts = [None, "", "a b", "A  b"] + [" ".join(words(i, 30)) for i in range(20)]
    for i in range(60):  # variants of one text, some of them linked through others only
        variant = list(base)
        for at in range(i % 5):
            variant[(7 * i + at) % 120] = f"new{i}"
        texts.append(" ".join(variant))
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, bucket_limit=bucket_limit).collect()}
    prints = {100 - i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    changed = True
    while changed:
        near = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        changed, group = near != group, near
    assert {i: (f"{p:016x}", group[i]) for i, p in prints.items()} == {i: tuple(r)[1:] for i, r in found.items()}
    assert 1 < len(set(group.values())) < len(set(prints.values()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == {**{i: 1 for i in range(2, 201)}, 500: 400}


def test_statistics_and_learned_rules(spark, mixed):
    for row in quality.text_statistics(mixed).join(mixed.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(w, w[1:], w[2:]))
        twice = {x for x in windows if windows.count(x) > 1} if len(w) < 1000 else set()
        repeated = {at + k for at, x in enumerate(windows) if x in twice for k in range(3)}
        assert (row["n_words"], row["word_chars"]) == (len(w), sum(map(len, w)))
        assert len(w) >= 1000 or row["n_repeat_words"] == len(repeated)
    good = [(i, " ".join(words(i, 80)), 1) for i in range(300)]
    poor = [(i, " ".join(f"{w}***" for w in words(i, 80)), 0) for i in range(300, 400)]
    docs = spark.createDataFrame(good + poor, DOCS + ", quality int")
    judged, rules = quality.judge_documents(docs, docs.where("doc_id % 2 = 0"))
    assert rules and {r["doc_id"] for r in judged.where("kept").collect()} == set(range(300))
    judged, rules = quality.judge_documents(docs, docs.where("quality = 1"))
    assert not rules and judged.where("kept").count() == 400


def test_repeated_lines_equal_brute_force(spark):
    rng, docs = random.Random(4), []
    pool = [words(i, rng.randint(3, 60)) for i in range(30)]
    for i in range(60):
        lines = []
        for line in rng.choices(pool, k=4):
            line = list(line)
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = f"new{rng.randrange(9)}"
            lines.append(rng.choice([" ", "  ", "\t"]).join(line))
        docs.append((i, "\n".join(lines)))
    docs += [(60, "Read more\n\n日本語の段落です。\n a"), (61, "a\n\nRead  more\nread more\n \n日本語の段落です。\nmore Read")]
    docs += [(62, None), (63, ""), (None, docs[0][1])]
    seen, want = [], {}
    for i, text in docs[:62]:
        kept = []
        for line in text.split("\n"):
            w = line.split()
            s = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
            if not s or not any(len(s & t) >= 0.8 * len(s | t) for t in seen):
                kept.append(line)
            seen += [s] if s else []
        want[i] = "\n".join(kept)
    assert want[61] == "\nread more\n \nmore Read"
    want |= {62: None, 63: "", None: docs[0][1]}
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want and len(found) == len(docs)


def test_rows_with_equal_ids_are_told_apart(spark):
    a, b, c = (" ".join(words(i, 40)) for i in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (2, b), (2, a), (3, c), (None, c)], DOCS).coalesce(1)
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == [(1, a), (2, b), (3, c)]
    docs = spark.createDataFrame([(1, a), (1, a), (2, f"{b}\n{a}"), (2, f"{a}\n{c}")], DOCS).coalesce(1)
    left = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == sorted([(1, ""), (1, a), (2, b), (2, c)])


def test_toxicity_on_held_out_rows(spark):
    rows = []
    for i in range(900):
        text, toxic = words(i, 60), i % 3 == 0
        for at in range(1 + i % 7 if toxic else 0):  # an invented insult with changing ends
            text[at * 5] = "zzgrobl" + "aeiou"[i % 5]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], DOCS + ", toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 600"))
    assert model.thresholds == sorted(model.thresholds)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [i for i, r in found.items() if r["toxic"]] == [i for i in found if i < 900 and i % 3 == 0]
    assert found[606]["severity"] > found[600 + 30]["severity"] or found[606]["severity"] > 1.5
    assert toxicity.drop_toxic(docs, model).count() == 602
    clean = toxicity.fit_toxicity(docs, docs.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, clean).where("toxic").count() == 0


def test_toxic_documents_without_labels_go(spark, tmp_path):
    rows = [(i, " ".join([*words(i, 40), *["zzgrobl"] * (i % 3 == 0)]), int(i % 3 == 0)) for i in range(330)]  # an invented insult
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    docs.where("doc_id < 300").select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 300").select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    left = corpus_pipeline.drop_toxic_documents(spark, docs.where("doc_id >= 300"), str(tmp_path))
    assert {r["doc_id"] for r in left.collect()} == {i for i in range(300, 330) if i % 3}


def test_licenses_at_any_place(spark):
    mit = licenses.TEMPLATES["MIT"]
    edited = mit.replace("free of charge", "gratis").replace("merge, ", "")
    filler = [" ".join(words(i, 3 + 5 * i)) for i in range(20)]
    docs = [(i, f"{f}\n{mit if i % 2 else edited} {f}") for i, f in enumerate(filler)]
    docs += [(20, None), (21, ""), (22, mit[:150]), (23, "released  UNDER the MIT license!"), (24, filler[9])]
    found = licenses.scan_licenses(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [*((i, "MIT") for i in range(20)), (23, "MIT-notice")]
    assert {r["at_word"] for r in found if r["doc_id"] == 7} == {38}


def test_similar_licenses_are_told_apart(spark):
    known = list(licenses.TEMPLATES.items())
    docs = spark.createDataFrame([(i, f"a b {t} c") for i, (_, t) in enumerate(known)], DOCS)
    found = [(r["doc_id"], r["at_word"], r["license"]) for r in licenses.scan_licenses(docs).collect()]
    assert sorted(found) == [(i, 2, name) for i, (name, _) in enumerate(known)]
    wanted = {"Licensed under CC BY 4.0.", "Licensed under CC BY-NC-ND 4.0."}
    assert wanted <= set(licenses.TEMPLATES.values()) and {"MPL-2.0", "ISC", "Unlicense"} <= set(licenses.TEMPLATES)


def test_notices_in_a_row_are_separate(spark):
    mit = licenses.TEMPLATES["MIT"]
    found = licenses.scan_licenses(spark.createDataFrame([(1, f"{mit} {mit} {mit}")], DOCS)).collect()
    assert sorted(r["at_word"] for r in found) == [i * len(re.findall(r"\w+", mit)) for i in range(3)]


def test_mixture_meets_its_weights(spark):
    rows = [(i, " ".join(words(i, 20)), "big" if i % 10 < 7 else None if i % 10 == 9 else "small", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS + ", source string, tokens long")
    mixed, mixture = mixing.mix_sources(docs, evenness=1.0, max_passes=2.5)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    total = sum(counts.values())
    assert max(mixture.passes.values()) == pytest.approx(2.5) and mixed.where("mix_pass = 0").count() == 3000
    assert all(counts[s] / total == pytest.approx(w, abs=0.002) for s, w in mixture.weights.items())
    assert mixing.mix_sources(docs.limit(0))[0].count() == 0


def test_default_mixture_reaches_its_evenness():
    tokens = {"large": 1000, **{f"s{i}": 100 for i in range(19)}}
    mixture = mixing.choose_mixture(tokens)
    entropy = -sum(w * np.log(w) for w in mixture.weights.values())
    assert entropy == pytest.approx(0.95 * np.log(20)) and 1.5 < max(mixture.passes.values()) < 4


def test_shards_are_even_and_stable(spark, mixed):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 10_007), sharding.fill_table(names[:-1], 10_007)
    assert set(np.bincount(before)) <= {1000, 1001}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 10_007
    placed = sharding.place_documents(mixed, names)
    assert placed.count() == mixed.count() and placed.columns == [*mixed.columns, "slot", "shard"]
    again = sharding.place_documents(placed, names)
    assert again.columns == [*placed.columns, "slot_2", "shard_2"] and again.where("shard = shard_2").count() == placed.count()


def test_taken_column_names_are_kept(spark):
    line = " ".join(words(1, 9))
    rows = [(i, f"{line}\n{' '.join(words(i + 2, 9))}", "a", 7, 8, 9, 5, "g") for i in range(3)]
    columns = ", source string, lines_removed int, mix_pass int, MIX_ROW int, n_chars long, gone string"
    docs = spark.createDataFrame(rows, DOCS + columns)
    found = line_dedup.drop_repeated_lines(docs)
    assert sorted((r["doc_id"], r["lines_removed"], r["gone"], r["lines_removed_2"]) for r in found.collect()) == [
        (0, 7, "g", 0), (1, 7, "g", 1), (2, 7, "g", 1),
    ]
    mixed, _ = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "mix_pass_2", "mix_block", "mix_row_2"]
    assert {(r["mix_pass"], r["mix_pass_2"]) for r in mixed.collect()} == {(8, 0)}
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert left.columns == docs.columns and sorted(r["n_chars"] for r in left.collect())[0] == 5


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits, asked = 0, range(0, 1500, 20)
    for q in asked:
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        got = found[found["query_id"] == q].sort_values("rank")
        assert got["rank"].tolist() == list(range(1, 11)) and np.allclose(got["score"], scores[got["vec_id"]])
        assert got["vec_id"].tolist() == sorted(got["vec_id"], key=lambda i: (-round(scores[i], 9), i))
        hits += len(set(best) & set(got["vec_id"]))
    assert set(found["query_id"]) == set(asked) and hits >= 0.9 * 10 * len(asked)
    assert neighbours.nearest_neighbours(table.limit(0), table, k=3).count() == 0
