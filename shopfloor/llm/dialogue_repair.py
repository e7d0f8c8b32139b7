"""Least-cost repair of damaged conversations by generalised LR parsing.

A sound conversation is empty, or pairs of a user and an assistant turn after at
most one system turn. Turns can be deleted, given another role or inserted. The
parser follows all edits at once: its stacks share their lower parts, and of
stacks with equal tops only the one with the least (cost, edits) lives on, since
whatever follows treats them alike.

Turns are numbered in order and parsed in blocks of equal size, whatever
conversations they belong to. Most conversations lie within one block. Of one
that does not, each block gives its best edits from every stack top to every
other, and these are joined in order, so a conversation of any length is parsed
by many tasks. Texts stay out of all this: they are read again at the end, when
the edits are known, and stream through in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.ordering import with_global_position
from shopfloor.session import materialize

BLOCK_TURNS = 4096
#: Costs of a new role, a deleted turn, an inserted turn, and a kept turn that breaks off.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
SPACES = " \t\n\x0b\f\r"

#: LR table of the grammar ``Chat: nothing | Pairs | s Pairs; Pairs: u a | Pairs u a``,
#: whose symbols are the initials of roles. Reductions say how many states they remove.
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
_REDUCE = {5: 2, 7: 3}
_PAIRS = {0: 3, 1: 4}
_ACCEPT = (0, 3, 4)
_EMPTY = (0, None)
#: A stack for every top that can stand between two turns.
_STACKS = {0: _EMPTY, 1: (1, _EMPTY), 2: (2, _EMPTY), 3: (3, _EMPTY), 4: (4, (1, _EMPTY)), 6: (6, (3, _EMPTY))}

_PIECE = ("conv_id long, block long, whole boolean, min_turn long, max_turn long, turns long, first string, last string, "
          "blank long, duplicate long, truncated long, illegal long, "
          "ways array<struct<start:int,end:int,cost:long,audit:string>>")
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _shift(stack: tuple, symbol: str) -> tuple | None:
    to = _SHIFT.get((stack[0], symbol))
    if to is None:
        return None
    stack = (to, stack)
    while stack[0] in _REDUCE:
        for _ in range(_REDUCE[stack[0]]):
            stack = stack[1]
        stack = (_PAIRS[stack[0]], stack)
    return stack


def _merge(tops: dict, cost: int, audit: str, stack: tuple | None) -> bool:
    """Keep the better of two stacks with equal tops; says whether the new one is kept."""
    if stack is None or stack[0] in tops and tops[stack[0]][:2] <= (cost, audit):
        return False
    tops[stack[0]] = cost, audit, stack
    return True


def _insert(tops: dict) -> dict:
    """Add the stacks that inserted turns lead to."""
    tops, waiting = dict(tops), list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for symbol in "ua":
            if _merge(tops, cost + INSERT, audit + "I", moved := _shift(stack, symbol)):
                waiting.append(tops[moved[0]])
    return tops


def _read(tops: dict, initial: str, fault: str | None) -> dict:
    """Stacks after one more turn, whatever is done with it."""
    after: dict = {}
    for cost, audit, stack in _insert(tops).values():
        _merge(after, cost + DELETE, audit + "D", stack)
        if fault not in ("blank", "duplicate"):
            cost += BROKEN_OFF if fault else 0
            _merge(after, cost, audit + "K", _shift(stack, initial))
            for symbol in "ua":
                _merge(after, cost + REROLE, audit + "R", _shift(stack, symbol))
    return after


def _finish(tops: dict) -> tuple[int, str]:
    return min(found[:2] for top, found in _insert(tops).items() if top in _ACCEPT)


def _fits(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _piece(conv_id: int | None, block: int, rows: list[tuple], starts_block: bool, ends_block: bool) -> dict:
    """What one block knows of one conversation, whose rows are (turn, initial, fault)."""
    ways = []
    for start in _STACKS if starts_block else [0]:
        tops = {start: (0, "", _STACKS[start])}
        for _, initial, fault in rows:
            tops = _read(tops, initial, fault)
        ways += [{"start": start, "end": end, "cost": cost, "audit": audit} for end, (cost, audit, _) in tops.items()]
    turns = [turn for turn, _, _ in rows if turn is not None]
    faults = [fault for _, _, fault in rows]
    return {"conv_id": conv_id, "block": block, "whole": not starts_block and not ends_block,
            "min_turn": min(turns, default=None), "max_turn": max(turns, default=None), "turns": len(set(turns)),
            "first": rows[0][1], "last": rows[-1][1],
            **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(not _fits(a[1], b[1]) for a, b in zip(rows, rows[1:])), "ways": ways}


def _join_pieces(pieces: list[dict]) -> dict:
    """The report of a conversation from its pieces in order."""
    tops, turns, illegal = {0: (0, "")}, 0, 0
    newest, last = None, None
    for piece in pieces:
        after: dict = {}
        for way in piece["ways"]:
            if way["start"] in tops:
                cost, audit = tops[way["start"]]
                found = cost + way["cost"], audit + way["audit"]
                after[way["end"]] = min(found, after.get(way["end"], found))
        tops = after
        # Turns ascend, so only the turn at the seam can be in two pieces.
        turns += piece["turns"] - (piece["turns"] > 0 and piece["min_turn"] == newest)
        newest = piece["max_turn"] if piece["turns"] else newest
        illegal += piece["illegal"] + (last is not None and not _fits(last, piece["first"]))
        last = piece["last"]
    cost, audit = _finish({top: (*found, _STACKS[top]) for top, found in tops.items()})
    oldest = next((p["min_turn"] for p in pieces if p["turns"]), None)
    return {"conv_id": pieces[0]["conv_id"], "gaps": newest - oldest + 1 - turns if turns else 0,
            **{kind: sum(p[kind] for p in pieces) for kind in ("blank", "duplicate", "truncated")},
            "illegal": illegal, "cost": cost, "audit": audit}


def _arrow(schema: str) -> pa.Schema:
    long, text = pa.int64(), pa.string()
    kinds = {"long": long, "string": text, "boolean": pa.bool_(),
             "array": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", long), ("audit", text)]))}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.schema([(name, kinds[kind.split("<")[0]]) for name, kind in fields])


def _order(turns: DataFrame) -> DataFrame:
    """Turns with role and text filled in, and ``key``, which tells texts of one role apart."""
    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                          *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("key", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))


def _fault(text: Column, first: Column) -> Column:
    end = F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)
    return F.when(end == "", "blank").when(~first, "duplicate").when(~end.isin(*".!?"), "truncated")


def find_repairs(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    conv_id; gaps (missing numbers between its first and last turn); blank,
    duplicate and truncated turns (the first of these faults counts); illegal
    (neighbours whose roles cannot follow one another); cost; audit. ``audit``
    has one letter per edit in order: Keep, Rerole, Delete, Insert; of equally
    cheap edits, the least string. Blank turns and repeated ones must go.

    Turns follow ``turn`` (null first), then role, then a hash of the text. Null roles and texts
    count as one space, null ids form one conversation, a role other than
    system, user and assistant (by its initial) cannot be kept, and an empty
    table gives no rows. Other columns are not read. A conversation's edits are
    one string, so these have to fit a row.
    """
    rows = _order(turns)
    numbered = with_global_position(
        rows.select("conv_id", "turn", "role", "key", F.substring("role", 1, 1).alias("initial"),
                    _fault(F.col("text"), F.lit(True)).alias("fault")),
        [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "key")], "number")
    firsts = numbered.groupBy("conv_id", "role", "key").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("new"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("new").isNull(), "duplicate").otherwise(F.col("fault"))
    judged = (numbered.join(firsts, "number", "left")
              .select("number", "conv_id", "turn", "initial", fault.alias("fault"), F.floor(F.col("number") / block_turns).alias("block")))
    piece_schema, report_schema = _arrow(_PIECE), _arrow(_REPORT)

    def parse(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        ids, block = table["conv_id"].to_pylist(), table["block"][0].as_py()
        rows = list(zip(*[table[c].to_pylist() for c in ("turn", "initial", "fault")]))
        bounds = [0] + [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]] + [len(ids)]
        return pa.Table.from_pylist([_piece(ids[a], block, rows[a:b], a == 0, b == len(ids)) for a, b in zip(bounds, bounds[1:])],
                                    piece_schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_join_pieces([piece]) for piece in batch.to_pylist()], report_schema)

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_join_pieces(table.sort_by("block").to_pylist())], report_schema)

    pieces = materialize(judged.groupBy("block").applyInArrow(parse, _PIECE), "conversation_pieces")
    return (pieces.where("whole").mapInArrow(report, _REPORT)
            .unionByName(pieces.where("not whole").groupBy("conv_id").applyInArrow(join, _REPORT)))


def apply_repairs(turns: DataFrame, repairs: DataFrame, batch_chars: int = 1 << 22) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), edit, role, text.

    ``repairs`` comes from ``find_repairs`` on the same turns. Inserted turns have
    no text. Rows of a conversation lie in one partition, in order; they stream
    through it, so its length needs no memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        audit, at, position, role = "", 0, 0, ""

        def put(edit: str, own: str, text: str) -> tuple:
            nonlocal position, role
            # After a user comes the assistant, after anything else a user.
            role = own if edit == "K" else "assistant" if role[:1] == "u" else "user"
            position += 1
            return conv_id, position - 1, edit, role, text

        for batch in batches:
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    while at < len(audit):
                        yield put("I", "", "")
                        at += 1
                    conv_id, audit, at, position, role = row["conv_id"], row["audit"], 0, 0, ""
                    continue
                while audit[at] == "I":
                    yield put("I", "", "")
                    at += 1
                if audit[at] != "D":
                    yield put(audit[at], row["role"], row["text"])
                at += 1
        while at < len(audit):
            yield put("I", "", "")
            at += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for row in edited(batches):
            held.append(dict(zip(schema.names, row)))
            chars += len(row[4]) + 64
            if chars > batch_chars:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    both = _order(turns).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "key")
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(run, "conv_id long, position long, edit string, role string, text string"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``find_repairs`` for every id of ``conversations``, and a digest of each repaired conversation.

    repaired_sha256 covers ``role:text`` of all repaired turns, joined by line
    feeds. A conversation without turns has no faults and nothing to repair.
    """
    schema = pa.schema([("id", pa.int64()), ("sha", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if total:
                        done.append({"id": current, "sha": total.hexdigest()})
                    current, total = row["conv_id"], sha256()
                total.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if total:
            yield pa.RecordBatch.from_pylist([{"id": current, "sha": total.hexdigest()}], schema)

    repairs = materialize(find_repairs(turns), "conversation_repairs")
    digests = apply_repairs(turns, repairs).mapInArrow(digest, "id long, sha string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (ids.join(repairs, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
            .join(digests, F.col("wanted").eqNullSafe(F.col("id")), "left")
            .select(F.col("wanted").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
