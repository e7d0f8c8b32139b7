"""Packing of tokenised documents into training sequences as a cutting-stock problem.

Whole sequences are cut off long documents first. The rests, and all shorter
documents, are items of a cutting-stock problem: the histogram of their lengths
is small whatever the number of documents, so the linear program over packing
patterns is solved on the driver by column generation, where a knapsack
recursion finds the pattern worth adding. Rounded down, each pattern fills a
known number of sequences; documents take their places by rank within their
length class. What rounding leaves (less than one sequence per pattern) is
joined end to end and cut at sequence boundaries.
"""

from __future__ import annotations

import os
import string
from array import array
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from threading import Timer
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.word_hashes import slices
from shopfloor.session import materialize, small_batches

LENGTH = 2048
UNIT = 8
END_ID = 1
_CACHED_WORDS = 400_000
#: Text that is encoded at once, each distinct word of it once.
_ENCODED_BYTES = 1 << 22
_REMEMBERED_SECONDS = 5
_FORGETTING: list[Timer] = []
_SIGNS = string.punctuation.encode()
_END = array("H", [END_ID]).tobytes()
#: Byte-level vocabularies write every byte as a visible character: those that
#: have none as characters from U+0100 on, in order.
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or b >= 161 and b != 173))}


class WordTokenizer:
    """Token ids of texts for tokenizers that lower-case and never join white space to a token.

    Such a text's ids are those of its words in a row, so every distinct word
    is encoded once and remembered. Ids are 16-bit numbers.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self._known: dict[bytes, bytes] = {b"": b""}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of single words; those of letters in normal form go straight to the merges, which is faster."""
        merge, ids, others = self._tokenizer.model.tokenize, {}, []
        for word in words:
            if not word.isalpha() or word != word.lower():
                others.append(word)
            elif word.isascii():
                ids[word] = [t.id for t in merge(word)]
            elif is_normalized("NFC", word):
                ids[word] = [t.id for t in merge(word.encode().decode("latin-1").translate(_BYTE_SIGNS))]
            else:
                others.append(word)
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids.update((word, e.ids) for word, e in zip(others, encoded))
        return [array("H", ids[word]).tobytes() for word in words]

    def _learn(self, new: list[bytes]) -> None:
        # ASCII signs at the end, after a letter, are tokens of their own. A special token may end in some.
        marked = [w for w in new if w[-1] in _SIGNS and w.rstrip(_SIGNS)[-1:].isalpha() and b"<|" not in w]
        stems = [w.rstrip(_SIGNS) for w in marked]
        signs = [w[len(stem):] for w, stem in zip(marked, stems)]
        missing = [*set(new).difference(marked).union(p for p in [*stems, *signs] if p not in self._known)]
        for at in range(0, len(missing), 20_000):
            part = missing[at:at + 20_000]
            self._known.update(zip(part, self._encode_words([w.decode() for w in part])))
        self._known.update(zip(marked, [self._known[a] + self._known[b] for a, b in zip(stems, signs)]))

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text and the end id."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        # Special tokens are told apart by case, so texts with their marks stay as they are.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        row = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        distinct = pc.binary_join(row, " ")[0].as_py().encode().split(b" ")
        found = [*map(self._known.get, distinct)]
        if len(self._known) > _CACHED_WORDS:  # what these texts repeat is common and stays
            self._known = {b"": b""} | {w: ids for w, ids in zip(distinct, found) if ids is not None}
        missing = [i for i, ids in enumerate(found) if ids is None]
        self._learn([distinct[i] for i in missing])
        for i in missing:
            found[i] = self._known[distinct[i]]
        # The ids of all words in a row; those of a text lie between the offsets of its words.
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1][words.offsets.to_numpy() - words.offsets[0].as_py()]
        flat = memoryview(ids.buffers()[2] or b"")
        return [bytes(flat[a:b]) + _END for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so later tasks find its words encoded."""
    return WordTokenizer(path)


def _forget() -> None:
    word_tokenizer.cache_clear()
    pa.default_memory_pool().release_unused()


@contextmanager
def tokenizer_in_use(path: str) -> Iterator[WordTokenizer]:
    """The worker's tokenizer for one task.

    The worker forgets it a few seconds after its last task. It would otherwise
    hold the memory of all these words while it works on something else.
    """
    while _FORGETTING:
        _FORGETTING.pop().cancel()
    pa.default_memory_pool().release_unused()  # left by other work
    try:
        yield word_tokenizer(path)
    finally:
        timer = Timer(_REMEMBERED_SECONDS, _forget)
        timer.daemon = True
        timer.start()
        _FORGETTING.append(timer)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``capacity`` units (unbounded knapsack); sizes ascend."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        value[c], choice[c] = value[c - 1], -1
        if n := fitting[c]:
            worth = value[c - sizes[:n]] + prices[:n]
            k = int(worth.argmax())
            if worth[k] > value[c] + 1e-12:
                value[c], choice[c] = worth[k], k
    pattern, c = np.zeros(len(sizes)), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= int(sizes[choice[c]])
    return float(value[capacity]), pattern


def solve_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, by column generation.

    Starts from patterns of one length each. While a pattern is worth more than
    one sequence at the current prices it enters the basis; the search ends
    when the number of sequences is within ``gap`` of the least possible, which
    is never below the total size over the capacity.
    """
    m = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns)) if m else np.zeros((0, 0))
    amounts = inverse @ demand
    while amounts.sum() > (1 + gap) * (demand @ sizes) / capacity:
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + gap:
            break
        direction = inverse @ pattern
        rising = direction > 1e-9
        ratios = np.where(rising, amounts / np.where(rising, direction, 1), np.inf)
        out = int(ratios.argmin())
        amounts = amounts - ratios[out] * direction
        amounts[out] = ratios[out]
        amounts[amounts < 0] = 0
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        columns[:, out] = pattern
    return columns.T, amounts


@dataclass(frozen=True)
class Plan:
    """Places by length class and rank: (size, first rank, ranks, per sequence, first sequence)."""

    places: list[tuple[int, int, int, int, int]]
    sequences: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Round the patterns of ``histogram`` (items per size in units) down to whole sequences."""
    sizes = np.array(sorted(histogram), dtype=np.int64)
    patterns, amounts = solve_patterns(np.array([histogram[s] for s in sizes], dtype=float), sizes, capacity)
    taken, sequences, places = dict.fromkeys(histogram, 0), 0, []
    for pattern, amount in zip(patterns, np.floor(amounts + 1e-6).astype(int)):
        # Never more than there are items, whatever the rounding errors of the program.
        used = np.flatnonzero(pattern)
        amount = min([int(amount), *((histogram[sizes[i]] - taken[sizes[i]]) // int(pattern[i]) for i in used)])
        if amount > 0 and len(used):
            for i in used:
                size, each = int(sizes[i]), int(pattern[i])
                places.append((size, taken[size], amount * each, each, sequences))
                taken[size] += amount * each
            sequences += amount
    return Plan(places, sequences)


def tail_bounds(total: int, length: int) -> list[tuple[int, int]]:
    """Where to cut ``total`` tokens in a row: whole sequences, then powers of two, which need no padding."""
    bounds, at = [(s, s + length) for s in range(0, total - length + 1, length)], total - total % length
    for bit in reversed(range(length.bit_length())):
        if (total - at) >> bit:
            bounds.append((at, at + (1 << bit)))
            at += 1 << bit
    return bounds


def tokenize(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """Written table of token ids with each document's rank among the rests of its size and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, row = Counter(), 0
        task = TaskContext.get().partitionId()
        with tokenizer_in_use(tokenizer_file) as tokenizer:
            for batch in batches:
                for part in slices(batch, "text", _ENCODED_BYTES):
                    ids = tokenizer.encode(part["text"])
                    counts = [len(i) // 2 for i in ids]
                    sizes = [-(-(n % length) // UNIT) for n in counts]
                    local = []
                    for size in sizes:
                        local.append(ranks[size])
                        ranks[size] += 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(range(row, row + len(ids)), pa.int64()), pa.array([task] * len(ids), pa.int32()), part["doc_id"],
                         pa.array(counts, pa.int64()), pa.array(sizes, pa.int32()), pa.array(local, pa.int64()),
                         pa.array(ids, pa.binary())],
                        ["row", "task", "doc_id", "doc_tokens", "size", "local_rank", "ids"])
                    row += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with small_batches(docs.sparkSession):
        return materialize(rows.mapInArrow(
            run, "row long, task int, doc_id long, doc_tokens long, size int, local_rank long, ids binary"), "tokens")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pieces of training sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` has the piece's token ids as little-endian unsigned 32-bit numbers;
    each document ends with id 1. Sequences hold at most ``length`` tokens (a
    power of two); pieces lie in them without gaps, and each token is in
    exactly one piece. Null and empty texts are one end token. Ids may be null
    or repeated, every row is packed. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = tokenize(docs, path, length)
    slim = tokens.drop("ids")

    whole = (slim.where(F.col("doc_tokens") >= length)
             .select("task", "row", F.explode(F.sequence(F.lit(0), F.expr(f"doc_tokens div {length} - 1"))).alias("k"))
             .select("task", "row", (F.col("k") * length).alias("start"), F.lit(length).cast("long").alias("length")))

    rests = slim.where("size > 0").withColumn("rest", F.col("doc_tokens") % length)
    counts = materialize(rests.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n")), "length_counts")
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, length // UNIT)
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    places = spark.createDataFrame(plan.places, "p_size int, first long, ranks long, each long, first_sequence long")
    # The plan has at most one place per length class and pattern.
    ranked = materialize(
        rests.join(offsets, ["size", "task"]).withColumn("rank", F.col("before") + F.col("local_rank"))
        .join(F.broadcast(places), (F.col("size") == F.col("p_size")) & (F.col("rank") >= F.col("first"))
              & (F.col("rank") < F.col("first") + F.col("ranks")), "left")
        .select("task", "row", "rest", (F.col("doc_tokens") - F.col("rest")).alias("start"),
                F.expr("first_sequence + (rank - first) div each").alias("sequence_id")), "ranked_rests")
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("rest"), "task", "row")
    packed = (ranked.where("sequence_id is not null")
              .withColumn("offset", F.sum("rest").over(in_sequence) - F.col("rest"))
              .select("task", "row", "start", F.col("rest").alias("length"), "sequence_id", "offset"))

    # Fewer rows than patterns times places in a sequence, so one window may number them.
    left = ranked.where("sequence_id is null")
    total = left.agg(F.coalesce(F.sum("rest"), F.lit(0))).first()[0]
    bounds = spark.createDataFrame([(plan.sequences + i, a, b) for i, (a, b) in enumerate(tail_bounds(total, length))],
                                   "sequence_id long, low long, high long")
    running = left.withColumn("at", F.sum("rest").over(Window.orderBy("task", "row")) - F.col("rest"))
    tail = (running.drop("sequence_id")
            .join(F.broadcast(bounds), (F.col("at") < F.col("high")) & (F.col("at") + F.col("rest") > F.col("low")))
            .withColumn("from", F.greatest("at", "low"))
            .select("task", "row", (F.col("start") + F.col("from") - F.col("at")).alias("start"),
                    (F.least(F.col("at") + F.col("rest"), "high") - F.col("from")).alias("length"),
                    "sequence_id", (F.col("from") - F.col("low")).alias("offset")))

    first_free = plan.sequences + len(tail_bounds(total, length))
    alone = whole.withColumns({"sequence_id": F.monotonically_increasing_id() + first_free, "offset": F.lit(0).cast("long")})
    pieces = packed.unionByName(tail).unionByName(alone)

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([np.frombuffer(b.as_py(), "u2").astype("<u4").tobytes() for b in batch["ids"]], pa.binary())
            yield batch.set_column(batch.schema.names.index("ids"), "ids", ids)

    return (tokens.select("task", "row", "doc_id", "doc_tokens", "ids").join(pieces, ["task", "row"])
            .select("doc_id", "start", "length",
                    F.expr("substring(ids, cast(2 * start + 1 as int), cast(2 * length as int))").alias("ids"),
                    "doc_tokens", "sequence_id", "offset")
            .mapInArrow(widen, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                               "offset long"))
