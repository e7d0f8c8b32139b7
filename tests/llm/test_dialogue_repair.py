"""Conversation repair against a search over all edits of short made-up conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from shopfloor.llm.dialogue_repair import apply_repairs, find_repairs, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string, number long"
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Least cost, then least letters, over every choice for each turn and up to two inserted turns in each gap."""
    faults = faults_of(rows)
    choices = [[("D", 4, [])] if f in ("blank", "duplicate") else
               [("D", 4, []), ("K", 3 * bool(f), [(role, text)]), *[("R", 3 + 3 * bool(f), [(r, text)]) for r in ("user", "assistant")]]
               for (_, role, text), f in zip(rows, faults)]
    gap = [("", 0, [])] + [("I" * n, 3 * n, [(r, "") for r in roles]) for n in (1, 2) for roles in product(("user", "assistant"), repeat=n)]
    slots = [gap]
    for choice in choices:
        slots += [choice, gap]
    best = {"": (0, "", [])}
    for slot in slots:  # every prefix of roles keeps its best edits, nothing else is merged
        after: dict = {}
        for initials, (cost, letters, kept) in best.items():
            for letter, more, turns in slot:
                key = initials + "".join(r[:1] for r, _ in turns)
                new = cost + more, letters + letter, kept + [f"{r}:{t}" for r, t in turns]
                if len(key) <= len(rows) + 2 and (key not in after or new[:2] < after[key][:2]):
                    after[key] = new
        best = after
    return min((found for key, found in best.items() if SOUND.fullmatch(key)), key=lambda found: found[:2])


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], sha256(row[2].encode()).digest()))
    turns, faults = [t for t, _, _ in rows if t is not None], faults_of(rows)
    cost, audit, kept = cheapest(rows)
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit, sha256("\n".join(kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict:
    pick = random.Random(3)
    made = {i: [(None if pick.random() < .05 else pick.randrange(9), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                 pick.choice(["", " \n", None, "Yes.", "No", "Why? ", "So it is!", "Well,", f"Text {pick.random()}."])) for _ in range(pick.randrange(1, 7))]
            for i in range(120)}
    return made | {None: [(0, "user", "Hi."), (1, "assistant", "Hello.")]}


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_equal_a_search_over_all_edits(spark, conversations, block):
    rows = [(i, *row, "x", 1) for i, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in find_repairs(turns, block).collect()}
    assert found == {i: expected(rows)[:-1] for i, rows in conversations.items()}


def test_digests_cover_the_repaired_turns_of_every_conversation(spark, conversations):
    rows = [(i, *row, "x", 1) for i, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 5000, 0]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_digests(turns, ids).collect()}
    nothing = {5000: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    assert found == {i: expected(rows) for i, rows in conversations.items()} | nothing


def test_repaired_roles_alternate(spark, conversations):
    turns = spark.createDataFrame([(i, *row, None, 1) for i, t in conversations.items() for row in t], SCHEMA)
    roles: dict = {}
    for row in sorted(apply_repairs(turns, find_repairs(turns)).collect(), key=lambda r: r.position):
        roles[row.conv_id] = roles.get(row.conv_id, "") + row.role[0]
    assert all(SOUND.fullmatch(found) for found in roles.values())


def test_empty_table_has_no_repairs(spark):
    assert find_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
