"""Removal of benchmark passages with an FM-index over each shard of the corpus.

Benchmark texts are cut into windows of ten words. Each shard of documents is
indexed: words of the benchmark get numbers, runs of them are suffix-sorted,
and a wavelet matrix over the Burrows-Wheeler transform counts symbols before a
row. All windows are then searched backwards at once. Sampled suffix positions
say where the occurrences lie; overlapping ones merge into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.word_hashes import slices
from shopfloor.session import materialize

WINDOW = 10
#: Benchmark text that is searched at once; a larger benchmark takes several passes.
BLOCK_CHARS = 32_000_000
SHARD_BYTES = 4_000_000
SAMPLE_EVERY = 32

_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """Distinct windows of the benchmark as word numbers, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners = found.setdefault(tuple(ids[at:at + window]), set())
                if item is not None:
                    owners.add(item)
        self.items = list(found.values())
        lengths = np.array([len(w) for w in found], dtype=np.int64)
        self.shortest = int(lengths.min()) if len(lengths) else 0
        self.by_length = {int(n): (np.flatnonzero(lengths == n), np.array([w for w in found if len(w) == n], dtype=np.int64))
                          for n in np.unique(lengths)}


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Zeros separate runs. They are smaller than any word and all different, so
    no comparison goes past the end of a run.
    """
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum()).astype(np.int64)
    step = 1
    while True:
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), dtype=np.int64)])
        key = rank * (int(max(rank.max(), after.max())) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate([[0], (np.diff(key[order]) != 0)]))
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over runs of word numbers that are separated (and ended) by zeros."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        self.last = text[order - 1]  # the row of position 0 wraps round to the final zero
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.counts = WaveletMatrix(self.last, int(text.max()))
        # Run starts are sampled too, so no walk steps over a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(self.sampled, order, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence; patterns have equal lengths."""
        alive = np.flatnonzero((patterns < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(alive), dtype=np.int64), np.full(len(alive), len(self.last))
        for k in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, k]
            low = self.first[symbol] + self.counts.rank(symbol, low)
            high = self.first[symbol] + self.counts.rank(symbol, high)
            found = high > low
            alive, low, high = alive[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(alive, sizes), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        steps = np.zeros_like(rows)
        moving = np.flatnonzero(~self.sampled[rows])
        while len(moving):
            symbol = self.last[rows[moving]]
            rows[moving] = self.first[symbol] + self.counts.rank(symbol, rows[moving])
            steps[moving] += 1
            moving = moving[~self.sampled[rows[moving]]]
        return self.position[rows] + steps


def find_in_shard(texts: list[list[bytes]], phrases: Phrases) -> list[tuple[np.ndarray, set[str]]]:
    """For each text of the shard: a mask of its words inside any occurrence, and the items found."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # a zero after each text
    ids = np.zeros(starts[-1] + 1, dtype=np.int64)
    for start, size, text in zip(starts, sizes, texts):
        ids[start:start + size] = np.fromiter(map(phrases.number.get, text, repeat(0)), np.int64, size)
    hits, items = np.zeros(len(ids) + 1, dtype=np.int64), [set() for _ in texts]
    # Runs of benchmark words that are shorter than any window can hold none.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
    opening, closing = edges[::2], edges[1::2]
    long_enough = closing - opening >= max(1, phrases.shortest)
    opening, closing = opening[long_enough], closing[long_enough]
    if len(opening) and phrases.items:
        keep = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(keep, opening, 1)
        np.add.at(keep, closing + 1, -1)  # with the separator behind each run
        where = np.flatnonzero(np.cumsum(keep)[:-1])
        index = FMIndex(ids[where])
        for length, (numbers, patterns) in phrases.by_length.items():
            pattern, position = index.search(patterns)
            at = where[position]
            np.add.at(hits, at, 1)
            np.add.at(hits, at + length, -1)
            document = np.searchsorted(starts, at, side="right") - 1
            for d, p in np.unique(np.column_stack([document, numbers[pattern]]), axis=0):
                items[d] |= phrases.items[p]
    inside = np.cumsum(hits) > 0
    return [(inside[a:a + n], found) for a, n, found in zip(starts, sizes, items)]


def spans_of(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def cut_words(text: str, mask: np.ndarray) -> str:
    """``text`` without the words in ``mask`` and what stands between them."""
    raw, kept, at = text.encode(), [], 0
    places = [(m.start(), m.end()) for m in _WORD.finditer(raw)]
    for span in spans_of(mask):
        kept.append(raw[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _search(rows: DataFrame, phrases: Phrases, last: bool) -> DataFrame:
    """Add the spans and items of one block of phrases to ``rows``; the last pass also cuts the text."""
    struct = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                texts = part["text"].to_pylist()
                found = find_in_shard([words(t) for t in texts], phrases)
                clean, spans, items = [], [], []
                for text, (mask, new), old_spans, old_items in zip(
                        texts, found, part["spans"].to_pylist(), part["items"].to_pylist()):
                    for span in old_spans:
                        mask[span["start"]:span["end"]] = True
                    spans.append(spans_of(mask))
                    items.append(sorted(new | set(old_items)))
                    clean.append(cut_words(text, mask) if last and mask.any() else None)
                columns = {**{n: part[n] for n in part.schema.names},
                           "n_words": pa.array([len(m) for m, _ in found], pa.int64()),
                           "spans": pa.array(spans, pa.list_(struct)), "items": pa.array(items, pa.list_(pa.string())),
                           "clean_text": pa.array(clean, pa.string())}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(run, rows.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All columns of ``docs`` plus n_words, spans, items and clean_text.

    ``spans`` are the stretches of words inside any benchmark window, merged;
    ``items`` the ids (as sorted strings) of items with a window in the text,
    and ``clean_text`` the text without the spans, null where there are none.
    An item of fewer than ten words is one window. Null texts have no words;
    items without an id still mark words. Columns of ``docs`` with these names
    are replaced. A benchmark beyond ``block_chars`` is searched in blocks, one
    pass over the documents each, so a task never holds more than one block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // block_chars))
    rows = docs.drop("n_words", "spans", "items", "clean_text").withColumns({
        "text": F.coalesce("text", F.lit("")), "n_words": F.lit(0).cast("long"),
        "spans": F.array().cast("array<struct<start:long,end:long>>"), "items": F.array().cast("array<string>"),
        "clean_text": F.lit(None).cast("string")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        phrases = Phrases(list(zip(part["item_id"].to_pylist(), part["text"].to_pylist())))
        rows = _search(rows, phrases, last=block == blocks - 1)
        if block < blocks - 1:
            rows = materialize(rows, "searched_documents")
    return rows
