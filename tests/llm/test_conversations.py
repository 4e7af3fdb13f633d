"""Conversation repair against all ways to edit short conversations.

All turns are made up for the tests.
"""

from __future__ import annotations

import random

from weft.llm import conversations as conv

TURNS = "conv_id long, turn int, role string, text string, position int, audit string"


def cheapest(symbols: str) -> tuple[int, str]:
    """Least cost and audit by trying every edit of every turn, with up to three insertions between."""
    def inserted(ways):
        for _ in range(3):
            for state, (cost, made) in list(ways.items()):
                way, to = (cost + conv.INSERT, made + "I"), conv.NEXT[state]
                ways[to] = min(ways.get(to, way), way)
        return ways

    ways = {conv.START: (0, "")}
    for letter in symbols:
        new = {}
        for state, (cost, made) in inserted(ways).items():
            for name, more, to in conv.edits(letter)[state]:
                way = (cost + more, made + name)
                new[to] = min(new.get(to, way), way)
        ways = new
    return min(way for state, way in inserted(ways).items() if state in (conv.START, conv.ASSISTANT))


def test_audits_equal_trying_all_edits():
    rng = random.Random(1)
    for n in range(3000):
        letters = rng.choices("ABCDEFGHIJKLMNOP" if n % 2 else "EIEIEIAHLF", k=rng.randint(0, 9))
        symbols = "".join(letter * rng.choice([1, 1, 2, 3, 9]) for letter in letters)
        assert conv.audit(symbols) == cheapest(symbols)


def test_very_long_runs():
    cost, made = conv.audit("E" * 1_000_001 + "I")  # a million user turns before the answer
    assert cost == 500_000 and len(made) == 1_000_002 and set(made) == {"K", "R"}


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 3, "assistant", "Hi!"), (1, 3, "assistant", "Hi!"),  # a gap and a repeated row
        (2, None, None, None), (2, None, "user", "?"), (2, 1, "tool", "x."),
        (3, 1, "system", "Be brief."), (3, 2, "user", " \n"), (3, 3, "user", "word " * 200_000),
        (None, 1, "user", "No conversation."), (4, 1, "", ""),
    ]
    turns = spark.createDataFrame([(*r, 7, "taken") for r in rows], TURNS)
    audits, repaired = conv.repair_conversations(turns)
    assert sorted(tuple(r) for r in audits.collect()) == [
        (1, 1, 0, 1, 0, 1, 2, "KKD"),
        (2, 0, 1, 0, 0, 2, 3, "DKR"),
        (3, 0, 1, 0, 1, 1, 6, "DDD"),
        (4, 0, 1, 0, 0, 0, 2, "D"),
    ]
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (2, 0, "user", "?"), (2, 1, "assistant", "x."),
    ]
    assert {r["conv_id"] for r in conv.conversation_digests(repaired).collect()} == {1, 2}
    assert all(part.count() == 0 for part in conv.repair_conversations(turns.limit(0)))
