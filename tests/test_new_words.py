"""Words found from character counts, against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log

import pytest

from weft.operators import new_words
from weft.plans import text_jobs


def plain_words(texts: list[str], least_cohesion: float = 3, least_freedom: float = 1) -> dict[str, tuple]:
    counts, before, after = Counter(), defaultdict(Counter), defaultdict(Counter)
    for text in texts:
        for run in re.findall("[一-鿿]+", text or ""):
            for a in range(len(run)):
                for b in range(a + 1, min(len(run), a + 4) + 1):
                    s = run[a:b]
                    counts[s] += 1
                    before[s][run[a - 1] if a else ""] += 1
                    after[s][run[b : b + 1]] += 1
    total = sum(n for s, n in counts.items() if len(s) == 1)
    entropy = lambda c: -sum(n / c.total() * log(n / c.total()) for n in c.values())
    found = {}
    for s, n in counts.items():
        if len(s) > 1 and n >= 5:
            cohesion = min(log(n * total / (counts[s[:i]] * counts[s[i:]])) for i in range(1, len(s)))
            freedom = min(entropy(before[s]), entropy(after[s]))
            if cohesion >= least_cohesion and freedom >= least_freedom:
                found[s] = (n, pytest.approx(cohesion), pytest.approx(freedom))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_words_equal_plain_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = {r["doc_id"]: r["sentence"] for r in spark.read.parquet(f"{path}/docs.parquet").collect()}
    entries = spark.read.parquet(f"{path}/lexicon.parquet").collect()
    known = {r["word"].strip(" ") for r in entries if r["tag"] not in ("nr", "ns")}
    found = {r["word"]: tuple(r)[1:] for r in text_jobs.find_new_words(spark, path).collect()}
    expected = {s: (*figures, s in known) for s, figures in plain_words(list(docs.values())).items()}
    assert found == expected and found


def test_odd_rows_and_text_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(new_words, "TASK_CHARACTERS", 20)
    words = ["天地", "玄黄宇", "宙洪荒日", "月", "盈昃辰宿"]
    texts = ["".join(words[(i * j + j) % 5] for j in range(i % 9)) + " a月" * (i % 2) for i in range(60)] + [None, "", "abc", "月"] * 3
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["word"]: tuple(r)[1:] for r in new_words.find_words(frame, "text", min_cohesion=1.0, min_freedom=0.5).collect()}
    assert found == plain_words(texts, 1.0, 0.5) and found
    assert new_words.find_words(frame.where("text = 'abc' or text is null"), "text").count() == 0


def test_text_is_cut_once_at_each_character(spark, tmp_path):
    runs = spark.createDataFrame([("天地玄黄宇宙", 2), ("天", 1)], "run string, times long")
    strings = new_words._count_strings(runs, 5, str(tmp_path / "strings"))
    rows = {r["length"]: r["n"] for r in strings.groupBy("length").sum("n").toDF("length", "n").collect()}
    assert rows == dict.fromkeys(range(1, 6), 2 * (6 + 1) + 2)  # and once at the start of each run
