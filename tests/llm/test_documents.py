"""Document operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import near_duplicates
from shopfloor.llm.decontamination import find_passages
from shopfloor.llm.exact_dedup import EXACT_COPIES_SQL, find_copies, split_directory
from shopfloor.llm.line_dedup import drop_repeated_lines
from shopfloor.llm.near_duplicates import link_near_duplicates
from shopfloor.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, extra string"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, short, empty and missing ones."""
    base, other, shared = prose(1, 120), prose(2, 90), prose(3, 60)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:60] + ["new"] + base[61:]),
             " ".join(base[:40] + ["x", "y"] + base[42:]), " ".join(other), " ".join(other[:30] + shared + other[30:]),
             " ".join(prose(4, 20) + shared), " ".join(shared + shared), None, "", " \n\t", "one", "One", "a b c d", "É é",
             "é É", "l1\nl2\nl3\nl4", "x\nl2\nl3\nl4\ny", "\n".join("a" * 9), "l1\nl2\nl3\nl4", "word " * 3000]
    return [(i, t, "e") for i, t in enumerate(texts)] + [(None, "one", None), (None, None, None), (4, " ".join(other), "e")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def collect(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_exact_copies_equal_the_sql_statement(docs, rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, extra VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    assert collect(find_copies(docs)) == Counter(con.execute(EXACT_COPIES_SQL).fetchall())


def test_directory_splits_only_overfull_buckets():
    directory = dict(split_directory({0: 9, 1: 1, 5: 2}, bits=3, capacity=3))
    assert directory == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 4}


def test_repeated_passages_equal_brute_force(docs, rows):
    owners = defaultdict(set)
    split = [(-1 if i is None else i, (t or "").encode().split()) for i, t, _ in rows]
    for i, words in split:
        for a in range(len(words) - 49):
            owners[tuple(words[a:a + 50])].add(i)
    expected = Counter()
    for i, words in split:
        gone = {p for a in range(len(words) - 49) if min(owners[tuple(words[a:a + 50])]) < i for p in range(a, a + 50)}
        kept = b" ".join(w for p, w in enumerate(words) if p not in gone).decode()
        expected[(None if i == -1 else i, len(words), len(gone), kept)] += 1
    assert collect(drop_repeated_passages(docs)) == expected


def test_near_duplicate_components_equal_all_pairs(docs, rows):
    sets = []
    for i, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append((i, {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()))
    label = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in link_near_duplicates(docs).where("doc_id is not null").collect()}
    assert found == {(i, len(s), label[i]) for i, s in sets if i is not None}


@pytest.mark.parametrize("ranges", [1, 8])
def test_overlap_filter_keeps_all_sets_with_a_partner_and_no_lone_ones(spark, monkeypatch, ranges):
    monkeypatch.setattr(near_duplicates, "_HELD", 100)  # several blocks a task
    texts = [" ".join(prose(n, 100) + tail) for n in range(5) for tail in ([], ["more"], ["other", "end"])]
    alone = [" ".join(prose(n, 100)) for n in range(10, 15)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts + alone)), "doc_id long, text string").repartition(3, "doc_id")
    passing = {r.digest for r in near_duplicates._overlapping(docs, ranges).collect()}
    _, _, digests = near_duplicates.shingle_sets(pa.array(texts))
    assert passing == set(digests.view("int64").tolist())


def test_bit_packing_round_trip():
    for numbers in ([], [0], [0, 0, 0], [5, 0, 1023], [2**32 - 1, 1]):
        packed = near_duplicates._packed(np.array(numbers, np.int64))
        assert near_duplicates._unpacked(packed).tolist() == numbers


def test_repeated_lines_go_from_later_places(spark):
    texts = ["a\nb\nc\nd", "x\nb\nc\nd\ny", "a\nb\nc\nd", "p\np\np\np\np\np", "a\nb", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in drop_repeated_lines(docs).collect()}
    assert kept == {0: (4, 0, texts[0]), 1: (5, 3, "x\ny"), 2: (4, 4, ""), 3: (6, 3, "p\np\np"), 4: (2, 0, "a\nb"), 5: (1, 0, "")}


@pytest.mark.parametrize("block_chars", [1 << 20, 200])
def test_benchmark_passages_equal_brute_force(docs, rows, block_chars):
    def words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    items = [(7, " ".join(prose(3, 30))), (10, "W" + " w".join(w[1:] for w in prose(1, 12))), (11, "l2, l3"), (12, None), (13, "..")]
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for a in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[a:a + 10])].add(str(item))
    expected = Counter()
    for i, text, _ in rows:
        own, hit, found = words(text), set(), set()
        for a in range(len(own)):
            for n in (10, 2):
                if tuple(own[a:a + n]) in windows and a + n <= len(own):
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(own[a:a + n])]
        expected[(i, len(own), len(hit), ",".join(sorted(found)))] += 1
    benchmark = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    result = find_passages(docs, benchmark, block_chars)
    assert result.columns[:3] == docs.columns
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda t, s: t + s["end"] - s["start"])
    assert collect(result.select("doc_id", "n_words", hits, F.array_join("items", ","))) == expected
    again = find_passages(result.select("doc_id", F.coalesce("clean_text", "text").alias("text")), benchmark)
    assert again.where("size(spans) > 0").count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (find_copies(empty), drop_repeated_lines(empty), drop_repeated_passages(empty),
                   link_near_duplicates(empty), find_passages(empty, benchmark)):
        assert result.count() == 0


def test_text_digest_is_of_the_normalised_text(docs):
    digests = {r.doc_id: r.text_sha256 for r in find_copies(docs).collect()}
    assert digests[14] == sha256("É é".encode()).hexdigest() and digests[8] == sha256(b"").hexdigest()
