"""Personal data in texts: known patterns, and what resembles them.

Mail and network addresses, card and phone numbers in their usual form are
found by pattern. Others are misspelt or written differently. For these, a
semi-Markov conditional random field scores whole spans by their shape, and
dynamic programming over spans of bounded length picks boundaries and kinds
together. It learns from the spans that the patterns find in a sample of the
corpus, as they stand and with slips made in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TOKENS = 16
SAMPLE_DOCS = 4000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_TOKEN = re.compile(r"\w++|\W")
#: Made-up numbers that are no personal data, in common forms.
OTHER_NUMBERS = ("2026-03-02", "02.03.2026", "2026-03-02 14:30:00", "12:45:10.250", "1,250,000.00", "1 250 000", "1990-2010",
                 "978-3-16-148410-0", "3.14159265", "10.1000/1234567", "2.10.4-20260302", "#1048576", "1234567", "20260302143000")


def _passes_luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of data in its usual form; matches of different kinds can overlap."""
    found, free = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            found.append((start, domain.end(), "email"))
            free = domain.end()
    for ip in _IP.finditer(text):
        parts = [part.lstrip("0") for part in ip[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((*ip.span(), "ip"))
    for card in _CARD.finditer(text):
        if _is_card(_digits(card[0])):
            found.append((*card.span(), "card"))
    for phone in _PHONE.finditer(text):
        if 9 <= len(_digits(phone[0])) <= 15:
            found.append((*phone.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _islands(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words that hold a digit or an at sign; no span lies outside them."""
    start = end = None
    for word in _WORD.finditer(text):
        if end is not None and word.start() == end + 1 and text[end] == " ":
            end = word.end()
            continue
        if end is not None:
            yield start, end
        start, end = word.span()
    if end is not None:
        yield start, end


def _sort_of(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.isalpha() else " " if char.isspace() else char


def _features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What is scored of a whole span: its shape, its numbers and what stands beside it."""
    span = text[start:end]
    numbers = re.findall(r"[0-9]+", span)
    digits = "".join(numbers)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    return ("any", f"shape {shape[:40]}", f"numbers {' '.join(str(len(n)) for n in numbers)[:40]}",
            f"digits {min(20, len(digits))}", f"card number {_is_card(digits)}", f"letters {'a' in shape} at {shape.count('@')}",
            f"signs {''.join(sorted(set(shape) - set('a9')))[:12]}",
            f"before {_sort_of(text[start - 1]) if start else ''}", f"after {_sort_of(text[end]) if end < len(text) else ''}")


def _candidates(text: str, start: int, end: int, taken: list[tuple]) -> tuple[list[int], list[tuple[int, int]]]:
    """Token bounds of an island, and the spans between them that could be personal data."""
    bounds = [start + t.start() for t in _TOKEN.finditer(text[start:end])] + [end]
    counts = np.concatenate([[0], np.cumsum([sum(map(str.isdigit, text[a:b])) + 7 * (text[a] == "@")
                                             for a, b in zip(bounds, bounds[1:])])])
    opens = [text[a].isalnum() or text[a] in "+(" for a in bounds[:-1]]
    closes = [False] + [text[b - 1].isalnum() for b in bounds[1:]]
    spans = []
    for a in range(len(bounds) - 1):
        if opens[a]:
            for b in range(a + 1, min(a + SPAN_TOKENS, len(bounds) - 1) + 1):
                if closes[b] and counts[b] - counts[a] >= 7 and not any(
                        s < bounds[b] and bounds[a] < e for s, e, _ in taken):
                    spans.append((a, b))
    return bounds, spans


class SpanModel:
    """Weights of span features for each kind; text outside spans scores zero."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    def find(self, text: str, known: list[tuple]) -> list[tuple[int, int, str]]:
        """The best set of further spans that overlap neither one another nor the known ones."""
        found = []
        for start, end in _islands(text) if self.weights else ():
            taken = [k for k in known if k[0] < end and start < k[1]]
            bounds, spans = _candidates(text, start, end, taken)
            if not spans:
                continue
            ending: dict[int, list] = {}
            for a, b in spans:
                score = sum(self.weights.get(f, 0) for f in _features(text, bounds[a], bounds[b]))
                if np.max(score) > 0:
                    ending.setdefault(b, []).append((a, float(np.max(score)), KINDS[int(np.argmax(score))]))
            best, last = [0.0], [None]
            for b in range(1, len(bounds)):
                options = [(best[b - 1], None)] + [(best[a] + score, (a, kind)) for a, score, kind in ending.get(b, ())]
                top = max(options, key=lambda option: option[0])
                best.append(top[0])
                last.append(top[1])
            b = len(bounds) - 1
            while b:
                if last[b]:
                    found.append((bounds[last[b][0]], bounds[b], last[b][1]))
                    b = last[b][0]
                else:
                    b -= 1
        return found


def _with_slip(span: str, kind: str) -> str:
    """A span as it is often mistyped, so that no pattern finds it."""
    if kind == "email":
        name, domain = span.split("@")
        return f"{name}@{domain.replace('.', ',', 1)}"
    if kind == "card":
        return re.sub(r"([0-9]{4})(?=[0-9])", r"\1.", _digits(span))
    if kind == "phone":
        return re.sub(r"^\+[0-9]+ ", "", span) if " " in span else span[1:]
    return span


def _examples(text: str) -> Iterator[tuple]:
    """Islands as (tokens, candidates with features, kind of each candidate), as they are and with slips."""
    known = known_spans(text)
    for start, end in _islands(text):
        inside = [k for k in known if start <= k[0] and k[1] <= end]
        if any(a[1] > b[0] for a, b in zip(inside, inside[1:])):
            continue
        for slip in (False, True) if inside else (False,):
            part, spans, at = text[max(0, start - 1):start], {}, start
            for s, e, kind in inside:
                part += text[at:s]
                written = _with_slip(text[s:e], kind) if slip else text[s:e]
                spans[len(part), len(part) + len(written)] = KINDS.index(kind)
                part, at = part + written, e
            part += text[at:end]
            bounds, found = _candidates(part + text[end:end + 1], start - max(0, start - 1), len(part), [])
            yield (len(bounds) - 1, tuple((a, b, _features(part + text[end:end + 1], bounds[a], bounds[b])) for a, b in found),
                   tuple(spans.get((bounds[a], bounds[b]), -1) for a, b in found))


def fit(texts: list[str], rounds: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> SpanModel:
    """Maximise the likelihood of the known spans among all ways to cut the islands into spans."""
    counted = Counter(example for text in texts for example in _examples(text) if example[1])
    if not any(kind >= 0 for _, _, kinds in counted for kind in kinds):
        return SpanModel({})
    counted.update(example for number in OTHER_NUMBERS for example in _examples(f" {number} ") if example[1])
    names = {f: i for i, f in enumerate(sorted({f for _, spans, _ in counted for _, _, fs in spans for f in fs}))}
    rows = np.array([[names[f] for f in fs] for _, spans, _ in counted for _, _, fs in spans])
    truth = np.zeros((len(rows), len(KINDS)))
    kinds = [kind for _, _, own in counted for kind in own]
    truth[[i for i, k in enumerate(kinds) if k >= 0], [k for k in kinds if k >= 0]] = 1
    # Frequent forms count by the root of their number, or they would drown the rare ones.
    share = np.repeat([n ** 0.5 for n in counted.values()], [len(spans) for _, spans, _ in counted])
    weights = np.zeros((len(names), len(KINDS)))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scores = weights[rows].sum(axis=1)
        total = np.logaddexp.reduce(scores, axis=1)
        chance, at = np.zeros(len(rows)), 0
        for n, spans, _ in counted:
            own = total[at:at + len(spans)]
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            # Candidates come in the order of their starts, so all that lead to a start are done before it.
            done = 0
            for (a, b, _), score in zip(spans, own):
                while done < a:
                    done += 1
                    ahead[done] = np.logaddexp(ahead[done], ahead[done - 1])
                ahead[b] = np.logaddexp(ahead[b], ahead[a] + score)
            while done < n:
                done += 1
                ahead[done] = np.logaddexp(ahead[done], ahead[done - 1])
            done = n
            for (a, b, _), score in zip(reversed(spans), own[::-1]):
                while done > a:
                    done -= 1
                    behind[done] = np.logaddexp(behind[done], behind[done + 1])
                behind[a] = np.logaddexp(behind[a], behind[b] + score)
            while done > 0:
                done -= 1
                behind[done] = np.logaddexp(behind[done], behind[done + 1])
            chance[at:at + len(spans)] = [np.exp(ahead[a] + score + behind[b] - ahead[n]) for (a, b, _), score in zip(spans, own)]
            at += len(spans)
        expected = chance[:, None] * np.exp(scores - total[:, None])
        slope = -ridge * weights
        np.add.at(slope, rows, ((truth - expected) * share[:, None])[:, None, :])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return SpanModel({name: weights[i] for name, i in names.items()})


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SpanModel:
    """Fit the model on at most ``sample_docs`` documents with digits or at signs, chosen by a hash of their ids."""
    holds = docs.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    chosen = holds.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    # Only the words of interest leave the executors, with one character on either side.
    words = r"(?s)(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"
    sampled = (holds.join(F.broadcast(chosen), "doc_id").select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(words), F.lit(0))).alias("part"))
               .groupBy("part").count().orderBy("part"))
    return fit([f" {row.part} " for row in sampled.toLocalIterator() for _ in range(row["count"])])


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """doc_id and spans of every document: array of (kind, start, end, known) in the order of starts.

    Offsets count code points, ``end`` is the first one after the span. ``known``
    tells spans found by pattern from those that the model adds; the model adds
    none that overlaps a known one, and none at all if the corpus gives it no
    examples. Null texts count as empty, repeated rows are kept, other columns
    are not read.
    """
    model = model or train(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())])

    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        known = known_spans(text)
        found = [(*s, True) for s in known] + [(*s, False) for s in model.find(text, known)]
        return [{"kind": kind, "start": start, "end": end, "known": sure}
                for start, end, kind, sure in sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([spans(t.as_py()) for t in batch["text"]], pa.list_(span))],
                                             ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,known:boolean>>")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
