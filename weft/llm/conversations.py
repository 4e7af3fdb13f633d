"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system turn followed by user and assistant turns in
alternation, ending with the assistant, and without blank, repeated or cut-off turns.  The
cheapest way there keeps, deletes or re-roles each turn and inserts empty ones.

Every turn becomes one symbol for its role and fault.  Equal symbols in a row form a run.  A
symbol's effect is a matrix of least costs between the states of a valid conversation, and a
run's effect is a power of it under (min, +), put together from cached powers of two.  The
costs still to come, known at the end of each run, then decide the choices within it.

A conversation may hold most of all rows: its turns are numbered by ranges, symbols are put
together in blocks, and texts only stream past.  The longest thing held at once is one
symbol for each turn of one conversation, as long as the audit that is returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.stored import stored

BLANKS = " \t\n\x0b\f\r"
ROLES = "sua"  # initials; every other role counts as unknown
FAULTS = ("none", "blank", "duplicate", "truncated")
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the state after an inserted or re-roled turn
KEPT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
BLOCK_BITS = 16
CACHED_POWERS = 12

Costs = tuple[int, ...]


def symbol(role: int, fault: int) -> str:
    """The letter for a role (0 to 3, 3 unknown) and a fault (0 to 3)."""
    return chr(ord("A") + 4 * role + fault)


@lru_cache(None)
def edits(letter: str) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state, the edits of one turn: their letter, cost and next state."""
    role, fault = divmod(ord(letter) - ord("A"), 4)
    extra = TRUNCATED if fault == 3 else 0
    out = []
    for state in range(4):
        found = [("D", DELETE, state)]
        if fault not in (1, 2):
            if (state, role) in KEPT:
                found.append(("K", extra, KEPT[state, role]))
            found.append(("R", REROLE + extra, NEXT[state]))
        out.append(tuple(found))
    return tuple(out)


@lru_cache(None)
def power(letter: str, p: int) -> tuple[Costs, ...]:
    """Least costs from each state to each other over ``2 ** p`` turns of one symbol."""
    if p:
        half = power(letter, p - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        costs, inserted = [NEVER] * 4, 0
        for _ in range(3):  # at most two turns are worth inserting in one place
            for _, cost, to in edits(letter)[state]:
                costs[to] = min(costs[to], inserted + cost)
            state, inserted = NEXT[state], inserted + INSERT
        rows.append(tuple(costs))
    return tuple(rows)


def before(letter: str, p: int, after: Costs) -> Costs:
    """Costs still to come before ``2 ** p`` turns, from those ``after`` them."""
    return tuple(min(map(int.__add__, row, after)) for row in power(letter, p))


def unroll(letter: str, p: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of ``2 ** p`` turns, least in ASCII order, and the state they lead to."""
    least = min(after)
    after = tuple(cost - least for cost in after)
    return (_unrolled if p <= CACHED_POWERS else _unrolled.__wrapped__)(letter, p, state, after)


@lru_cache(100_000)
def _unrolled(letter: str, p: int, state: int, after: Costs) -> tuple[str, int]:
    if p:
        first, state = unroll(letter, p - 1, state, before(letter, p - 1, after))
        second, state = unroll(letter, p - 1, state, after)
        return first + second, state
    costs, made = before(letter, 0, after), ""
    while True:
        options = [(name, cost + after[to], to) for name, cost, to in edits(letter)[state]]
        options.append(("I", INSERT + costs[NEXT[state]], NEXT[state]))
        name, _, to = min(o for o in options if o[1] == costs[state])
        made, state = made + name, to
        if name != "I":
            return made, state


def audit(symbols: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits' initials in order.

    Of equally cheap ways it is the least in ASCII order.
    """
    steps = []
    for letter, run in groupby(symbols):
        length = sum(1 for _ in run)
        steps += [(letter, p) for p in range(length.bit_length()) if length >> p & 1]
    ahead = [AT_END]
    for letter, p in reversed(steps):
        ahead.append(before(letter, p, ahead[-1]))
    made, state = [], START
    for (letter, p), after in zip(steps, ahead[-2::-1]):
        part, state = unroll(letter, p, state, after)
        made.append(part)
    return ahead[-1][START], "".join(made) + "I" * (AT_END[state] // INSERT)


def judge(symbols: str) -> tuple[int, int, int, int, int, str]:
    """Turns of each fault, neighbours with roles in a wrong order, cost and edits."""
    faults, illegal, last = [0] * 4, 0, None
    for letter, run in groupby(symbols):
        length = sum(1 for _ in run)
        role, fault = divmod(ord(letter) - ord("A"), 4)
        faults[fault] += length
        illegal += length - 1 + (last is not None and (last, role) not in ((0, 1), (1, 2), (2, 1)))
        last = role
    return (*faults[1:], illegal, *audit(symbols))


def _judge_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for f in frames:
        yield pd.concat([f[["conv_id"]], pd.DataFrame(map(judge, f["symbols"]), columns=columns, index=f.index)], axis=1)


def _apply_audits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns, from each conversation's audit followed by its turns."""
    conversation, left, state, position, out = None, iter(()), START, 0, []

    def add(role: str | None, text: str) -> None:
        nonlocal state, position
        if role is None:
            state = NEXT[state]
            role = "user" if state == USER else "assistant"
        else:
            state = KEPT[state, ROLES.index(role[0])]
        out.append((conversation, position, role, text))
        position += 1

    def insert() -> str | None:
        """Insert turns up to the next edit of an existing one; return that edit."""
        for edit in left:
            if edit != "I":
                return edit
            add(None, "")
        return None

    for f in frames:
        for conv_id, made, role, text in zip(f["conv_id"], f["audit"], f["role"], f["text"]):
            if made is not None:
                insert()
                conversation, left, state, position = conv_id, iter(made), START, 0
            elif (edit := insert()) != "D":
                add(role if edit == "K" else None, text)
        yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])
        out.clear()
    insert()
    yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audits and the repaired turns of ``turns(conv_id, turn, role, text)``.

    Turns count in the order of ``turn``, nulls first, then of role and text.  A turn is blank
    (null or no visible character), a duplicate (role and text seen earlier), truncated (its
    last visible character is none of ``.!?``) or fine; the first that applies counts.  Blank
    turns and duplicates must go.  Deleting costs 2, changing the role to user or assistant 1,
    inserting an empty turn 5, and leaving a truncated turn 5.

    Audits hold ``conv_id, gaps`` (numbers missing between the first and last ``turn``),
    ``blank, duplicate, truncated, illegal`` (neighbours other than system-user,
    user-assistant and assistant-user), ``cost`` and ``audit``, the edits' initials in order:
    Keep, Rerole, Delete, Insert.  Repaired turns hold ``conv_id, position`` (from 0), ``role,
    text``; a conversation may be left with none.  Roles are told apart by their first letter.
    Rows with a null ``conv_id`` are left out, an empty table gives two empty ones, and other
    columns are ignored.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").where("conv_id is not null")
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left(F.nullif("role", F.lit("")), F.lit(1))), F.lit(0)) - 1, F.lit(3))
    # Lengths keep role and text apart, so that only equal turns have equal digests.
    same = F.sha2(F.concat_ws(":", F.coalesce(F.length("role"), F.lit(-1)), "role", "text"), 256)
    fault = F.when(visible == "", 1).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    slim = rows.select("conv_id", "place", same.alias("same"), role.alias("r"), fault.alias("f"))
    slim = stored(slim, "turn-faults")
    firsts = slim.where("f != 1").groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    marked = slim.join(firsts.where("n > 1").drop("n"), ["conv_id", "same"], "left")
    fault = F.when((F.col("f") != 1) & (F.col("place") > F.col("first")), 2).otherwise(F.col("f"))
    letter = F.char(ord("A") + 4 * F.col("r") + fault)

    def in_order(place: str, text) -> F.Column:
        pieces = F.sort_array(F.collect_list(F.struct(F.col(place).alias("at"), text.alias("text"))))
        return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "").alias("symbols")

    blocks = marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(in_order("place", letter))
    whole = blocks.groupBy("conv_id").agg(in_order("block", F.col("symbols")))
    judged = whole.mapInPandas(
        _judge_all, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    audits = stored(rows.groupBy("conv_id").agg(gaps).join(judged, "conv_id"), "conversation-audits")

    heads = audits.select("conv_id", F.lit(-1).cast("long").alias("place"), "audit")
    streams = rows.select("conv_id", "place", "role", "text").unionByName(heads, allowMissingColumns=True)
    streams = streams.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    repaired = streams.mapInPandas(_apply_audits, "conv_id long, position long, role string, text string")
    return audits, repaired


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, digest = None, None
    for f in frames:
        done = []
        for conv_id, line in zip(f["conv_id"], f["line"]):
            if conv_id != conversation:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
    if digest:
        yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by line feeds.

    A hash must see its bytes in order, so each conversation streams through one task.
    """
    lines = repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return lines.select("conv_id", "line").mapInPandas(_digests, "conv_id long, sha256 string")
