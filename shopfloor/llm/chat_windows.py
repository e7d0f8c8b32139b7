"""Conversations as training windows under a token budget.

Turns are written with control strings around them; the same strings inside a
text are broken by a backslash, which reading removes. Prefix sums of turn
tokens choose how many whole turns fit a window. Every window starts with the
conversation's system turn and a limited stretch of earlier turns; both only
give context, so the loss mask covers each assistant text exactly once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BUDGET = 2048
HISTORY = 512

#: ``[INST]role\ntext[/INST]`` for every role but the assistant, whose turn is ``text</s>``.
_BREAK = re.compile(r"\\|\[(?=/?INST\])|<(?=/s>)")
_TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|(.*?)</s>", re.S)
WINDOW_SCHEMA = "conv_id long, window long, text string, context_chars long, loss array<struct<start:long,end:long>>, n_tokens long"


def escape(text: str) -> str:
    return _BREAK.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> str:
    if role == "assistant":
        return f"{escape(text)}</s>"
    # A line feed ends the role, so one inside a role is written as backslash and n.
    return f"[INST]{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}[/INST]"


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of formatted turns, as they were before formatting."""
    for found in _TURN.finditer(text):
        if found[3] is not None:
            yield "assistant", unescape(found[3])
        else:
            yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], found[1], flags=re.S), unescape(found[2])


class _Conversation:
    """The open window of one conversation; holds no more than one window of turns."""

    def __init__(self, conv_id: int | None, budget: int, history: int) -> None:
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, int] | None = None
        self.context: list[tuple[str, int]] = []
        self.new: list[tuple[str, int, bool]] = []
        self.number = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        used = sum(t[1] for t in self.context) + sum(t[1] for t in self.new)
        if self.new and used + tokens > self.budget:
            yield self.window()
            spent = self.system[1] if self.system else 0
            kept: list[tuple[str, int]] = []
            for turn, size, _ in reversed(self.new):
                if spent + size + tokens > self.budget or sum(t[1] for t in kept) + size > self.history:
                    break
                kept.insert(0, (turn, size))
                spent += size
            if self.system and self.system[1] + tokens <= self.budget and self.system[0] not in (k[0] for k in kept):
                kept.insert(0, self.system)
            self.context, self.new = kept, []
        turn = format_turn(role, text)
        if role == "system" and self.system is None:
            self.system = turn, tokens
        self.new.append((turn, tokens, role == "assistant"))

    def window(self) -> tuple:
        context = sum(len(t[0]) for t in self.context)
        at, loss = context, []
        for turn, _, target in self.new:
            if target:
                loss.append({"start": at, "end": at + len(turn) - len("</s>")})
            at += len(turn)
        text = "".join(t[0] for t in self.context) + "".join(t[0] for t in self.new)
        tokens = sum(t[1] for t in self.context) + sum(t[1] for t in self.new)
        self.number += 1
        return self.conv_id, self.number - 1, text, context, loss, tokens


def _as_batches(rows: Iterable[tuple], names: list[str], schema: pa.Schema, chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(dict(zip(names, row)))
        size += len(row[2]) if isinstance(row[2], str) else 64
        if size >= chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def token_counter(tokenizer_file: str) -> Callable[[list[str]], list[int]]:
    """Tokens of each text and its template, counted with a ``tokenizers`` file."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    frame = 8
    return lambda texts: [len(e.ids) + frame for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def build_windows(conversations: DataFrame, tokenizer_file: str | None = None, budget: int = BUDGET,
                  history: int = HISTORY) -> DataFrame:
    """Training windows: conv_id, window (from 0), text, context_chars, loss, n_tokens.

    Turns follow ``turn``, then role and text where it ties or is null. The
    first ``context_chars`` characters repeat earlier turns. ``loss`` lists the
    character spans to train on. A turn that exceeds the budget alone is kept
    whole in a window of its own; one that leaves no room for the system turn
    stands without it. Null texts and roles count as empty, null ids
    form one conversation, and other columns are not read. Rows stream through
    each task in order, so a conversation of any length needs memory for one
    window only.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("context_chars", pa.int64()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("n_tokens", pa.int64())])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        count, open_one = token_counter(path), None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part["text"].to_pylist()
                for conv_id, role, text, tokens in zip(part["conv_id"].to_pylist(), part["role"].to_pylist(), texts,
                                                       count(texts)):
                    if open_one is None or open_one.conv_id != conv_id:
                        if open_one:
                            yield open_one.window()
                        open_one = _Conversation(conv_id, budget, history)
                    yield from open_one.add(role, text, tokens)
        if open_one:
            yield open_one.window()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batches(windows(batches), schema.names, schema)

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                 *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, WINDOW_SCHEMA))


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation with digests of its turns and targets.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars, loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, started = None, False
        for batch in batches:
            for row in batch.to_pylist():
                if not started or row["conv_id"] != current:
                    if started:
                        yield current, turns, all_turns.hexdigest(), targets, all_targets.hexdigest(), chars
                    current, started = row["conv_id"], True
                    turns = targets = chars = 0
                    all_turns, all_targets = sha256(), sha256()
                text = row["text"]
                for role, content in read_turns(text[row["context_chars"]:]):
                    all_turns.update(f"{role}\n{content}\n".encode())
                    turns += 1
                for span in row["loss"]:
                    target = unescape(text[span["start"]:span["end"]])
                    all_targets.update(target.encode())
                    targets += len(target)
                chars += len(text)
        if started:
            yield current, turns, all_turns.hexdigest(), targets, all_targets.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batches(digests(batches), schema.names, schema)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))
