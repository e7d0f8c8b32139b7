"""Near-duplicates by an exact n-gram Jaccard join under several token orders.

A document is the set of its five-word shingles; two documents link when the
sets share at least 75 % of their union. The join never forms all pairs:

1. Equal sets are one class, and only one document stands for it.
2. A set with a partner shares at least 75 % of its shingles with other sets.
   Shingles are counted in ranges of their hashes, which leaves few classes.
3. Under any global order of shingles, linked sets share one among the first
   quarter of each (their prefix). Candidates must do so under three orders:
   rarest first, and by hash up and down.
4. Documents are compared first with a few pivots of their shingles, which
   joins most of a group. Then only pairs of documents in different groups
   remain, because links inside a group change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text import shuffle_partitions
from shopfloor.llm.word_hashes import hash_words, mix, rolling, slices
from shopfloor.operators.components import connected_components
from shopfloor.session import materialize, small_batches

SHINGLE = 5
PERCENT = 75
PIVOTS = 3
#: Shingles that a task gathers before it packs them.
_HELD = 1_000_000
#: Bits that tell the two million or so shingles of a range apart.
_KEY_BITS = 28
#: The map of documents still in play has 2^25 bits: at most half a million rows of 64.
_MAP_BITS = 25


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle) sorted and distinct, and each row's digest of its whole set.

    Texts with fewer words than a shingle have their word sequence as the only one.
    """
    words = hash_words(texts, lower=True)
    owners, counts = words.owners(), np.diff(words.first)
    starts = np.arange(max(0, len(owners) - SHINGLE + 1))
    starts = starts[owners[starts] == owners[starts + SHINGLE - 1]]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    alone = [mix(rolling(words.hashes[words.first[r]:words.first[r + 1]], int(counts[r])) + np.uint64(counts[r]))[0]
             for r in short]
    row = np.concatenate([owners[starts], short])
    shingle = np.concatenate([rolling(words.hashes, SHINGLE)[starts], np.array(alone, np.uint64)])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    row, shingle = row[new], shingle[new]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle + np.uint64(1)))])
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    return row, shingle, mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64))


def _classes(docs: DataFrame) -> DataFrame:
    """Written table of doc_id, n_shingles and digest of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, _, digest = shingle_sets(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.bincount(row, minlength=part.num_rows)), pa.array(digest.view(np.int64))],
                    ["doc_id", "n_shingles", "digest"])

    return materialize(docs.mapInArrow(run, "doc_id long, n_shingles long, digest long"), "shingle_classes")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 with as many bits each as the largest one needs."""
    width = int(numbers.max(initial=0)).bit_length()
    bits = np.unpackbits(numbers.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return np.array([len(numbers), width], np.uint32).tobytes() + np.packbits(bits).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    size, width = np.frombuffer(packed, np.uint32, 2).tolist()
    bits = np.zeros((size, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(packed, np.uint8, offset=8), count=size * width).reshape(size, width)
    return np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)


def _overlapping(docs: DataFrame, ranges: int) -> DataFrame:
    """Digests of the sets that share enough of their shingles with other documents to have a partner.

    A task works on blocks of documents. It settles the shingles that repeat
    inside a block and sends each shingle once, as its difference to the one
    before and the number of its document in the block. Who receives a range of
    shingles answers how many of each document's come from several blocks.
    Sets that have copies in other blocks always pass. Blocks are numbered by
    task, so ``docs`` must give the same rows in the same order when read again.
    """
    bits = np.uint64(64 - (ranges.bit_length() - 1))
    schema = "block long, range int, keys binary, owners binary, digests binary"
    names = ["block", "range", "keys", "owners", "digests"]

    def block(number: int, shingles: list[np.ndarray], rows: list[np.ndarray], digests: list[np.ndarray]) -> pa.RecordBatch:
        # Equal sets of a block are one owner; 0 stands for several.
        digest, owner_of = np.unique(np.concatenate(digests), return_inverse=True)
        shingle, owner = np.concatenate(shingles), (owner_of + 1).astype(np.int32)[np.concatenate(rows)]
        shingles.clear()  # the copies are sorted in their place
        rows.clear()
        order = np.argsort(shingle)
        shingle, owner = shingle[order], owner[order]
        del order
        first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        copies = np.bincount(owner_of, minlength=len(digest))
        total = np.bincount(owner, minlength=len(digest) + 1)[1:] // copies
        repeated = np.repeat(several, np.diff(np.append(first, len(shingle))))
        settled = np.bincount(owner[repeated], minlength=len(digest) + 1)[1:] // copies
        shingle, owner = shingle[first], np.where(several, 0, owner[first])
        part = (shingle >> bits).astype(np.int32) if ranges > 1 else np.zeros(len(shingle), np.int32)
        # With the range, a few more bits are enough: two shingles taken for one only let a set pass.
        key = ((shingle >> (bits - np.uint64(_KEY_BITS))) & np.uint64((1 << _KEY_BITS) - 1)).astype(np.uint32)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        spans = list(zip(starts, np.append(starts[1:], len(part))))
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * (len(spans) + 1), pa.int64()), pa.array([-1, *part[starts]], pa.int32()),
             pa.array([_packed(total), *(_packed(np.diff(key[a:b], prepend=np.uint32(0))) for a, b in spans)], pa.binary()),
             pa.array([_packed(settled), *(_packed(owner[a:b]) for a, b in spans)], pa.binary()),
             pa.array([digest.tobytes(), *[None] * len(spans)], pa.binary())], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        shingles, rows, digests, held, documents = [], [], [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                row, shingle, digest = shingle_sets(part["text"])
                shingles.append(shingle)
                rows.append((row + documents).astype(np.int32))
                digests.append(digest)
                held, documents = held + len(row), documents + len(digest)
                if held >= _HELD:
                    yield block(number, shingles, rows, digests)
                    number += 1
                    shingles, rows, digests, held, documents = [], [], [], 0, 0
        if held:
            yield block(number, shingles, rows, digests)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for number, parts in groupby(rows, key=lambda r: r["range"]):
            if number < 0:
                for part in parts:
                    yield pa.RecordBatch.from_arrays([pa.array([part[n]], t) for n, t in zip(names, types)], names)
                continue
            blocks, keys, owners = [], [], []
            for part in parts:
                blocks.append(part["block"])
                keys.append(np.cumsum(_unpacked(part["keys"]), dtype=np.uint32))
                owners.append(_unpacked(part["owners"]))
            every = np.concatenate(keys)
            every.sort()
            common = np.unique(every[1:][every[1:] == every[:-1]])
            shared = []
            for key, owner in zip(keys, owners):
                at = np.minimum(np.searchsorted(common, key), max(0, len(common) - 1))
                found = owner[common[at] == key] if len(common) else owner[:0]
                shared.append(np.unique(found[found > 0], return_counts=True))
            # Shingles that repeat inside one block are settled there, but also count for the others.
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int64()), pa.array([number] * len(blocks), pa.int32()),
                 pa.array([_packed(n) for _, n in shared], pa.binary()), pa.array([_packed(o) for o, _ in shared], pa.binary()),
                 pa.nulls(len(blocks), pa.binary())], names)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, parts in groupby(rows, key=lambda r: r["block"]):
            head = next(parts)  # range -1
            digest, total, shared = np.frombuffer(head["digests"], np.int64), _unpacked(head["keys"]), _unpacked(head["owners"])
            for part in parts:
                shared[_unpacked(part["owners"]) - 1] += _unpacked(part["keys"])
            passing = (total > 0) & (100 * shared.astype(np.int64) >= PERCENT * total.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(digest[passing])], ["digest"])

    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    tasks = shuffle_partitions(docs.sparkSession)
    answers = (docs.mapInArrow(send, schema)
               .repartition(tasks, "range", F.when(F.col("range") < 0, F.col("block")))
               .sortWithinPartitions("range").mapInArrow(answer, schema))
    return answers.repartition(tasks, "block").sortWithinPartitions("block", "range").mapInArrow(decide, "digest long")


def _maybe_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``; none that is in it goes.

    The ids set bits in a map of fixed size, small enough to broadcast however many there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << _MAP_BITS))
    bitmap = (ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")))
    return (rows.withColumn("place", place).withColumn("word", F.shiftright("place", 6))
            .join(F.broadcast(bitmap), "word").where(F.expr("bit_get(bits, cast(place & 63 as int)) = 1"))
            .select(rows.columns))


def _linked(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Whether two sets reach the similarity, given their shingles that any other set has."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= PERCENT * (size_a + size_b - common)


def _within_reach(n_a: Column, before_a: Column, n_b: Column, before_b: Column) -> Column:
    """Whether two sets can still link if the first shingle they share has so many before it in each.

    Those before it are not shared. True for that first one whenever the sets link.
    """
    needed = PERCENT * (n_a + n_b)
    return ((100 + PERCENT) * (n_a - before_a) >= needed) & ((100 + PERCENT) * (n_b - before_b) >= needed)


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that pass the prefix filters of both hash orders and then the full comparison."""
    pairs = materialize(pairs, "candidate_pairs")
    sets = _maybe_among(sets, pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    left = sets.select(*[F.col(c).alias(f"{c}_a") for c in sets.columns]).withColumnRenamed("id_a", "a")
    right = sets.select(*[F.col(c).alias(f"{c}_b") for c in sets.columns]).withColumnRenamed("id_b", "b")
    ascending = [F.slice(f"shingles_{s}", 1, F.col(f"prefix_{s}")) for s in "ab"]
    descending = [F.slice(f"shingles_{s}", -F.col(f"prefix_{s}"), F.col(f"prefix_{s}")) for s in "ab"]
    return (pairs.join(left, "a").join(right, "b")
            .where(F.arrays_overlap(*ascending) & F.arrays_overlap(*descending))
            .where(_linked(F.col("shingles_a"), F.col("shingles_b"), F.col("n_a"), F.col("n_b")))
            .select("a", "b"))


def _both_ways(links: DataFrame) -> DataFrame:
    return (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def _link_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, component) of class representatives that may have a partner."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = 1 << max(0, (size // 16_000_000).bit_length())
    # Most copies stay out, so that they do not count as partners.
    firsts = _maybe_among(docs, classes.select(F.col("id").alias("doc_id")), "doc_id")
    alive = materialize(classes.join(_overlapping(firsts, ranges), "digest", "left_semi").select("id", "digest"),
                        "classes_with_overlap")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, shingle, digest = shingle_sets(part["text"])
                own = (digest.view(np.int64) == part["digest"].to_numpy())[row]  # repeated ids can have other texts
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row[own])),
                                                  pa.array(shingle[own].view(np.int64))], ["id", "shingle"])

    alive = alive.withColumnRenamed("id", "doc_id")
    rows = materialize(_maybe_among(docs, alive, "doc_id").join(alive, "doc_id").select("doc_id", "text", "digest")
                       .mapInArrow(shingles, "id long, shingle long"), "class_shingles")
    common = materialize(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1"), "common_shingles")
    # Shingles of one set alone come first in every order, so they use up the prefix.
    sizes = classes.select("id", "n")
    lists = (rows.join(common, "shingle").groupBy("id")
             .agg(F.sort_array(F.collect_set(F.struct("df", "shingle"))).alias("ranked")).join(sizes, "id"))
    prefix = (F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - F.col("n") + F.size("ranked")).cast("int")
    sets = materialize(
        lists.withColumn("prefix", prefix).where("prefix > 0")
        .withColumn("ranked", F.transform("ranked", lambda t: t["shingle"]))
        .select("id", "n", "prefix", F.sort_array("ranked").alias("shingles"),
                F.slice("ranked", 1, F.col("prefix")).alias("first")), "candidate_sets")
    postings = materialize(
        sets.select("id", "n", (F.col("n") - F.size("shingles")).alias("alone"), F.posexplode("first").alias("place", "shingle"))
        .select("id", "n", (F.col("alone") + F.col("place")).alias("before"), "shingle"), "prefix_postings")
    sets = sets.drop("first")

    labels, links = sets.select("id", F.col("id").alias("component")), None
    while True:
        # Only shingles whose documents are in several groups can add anything.
        labelled = postings.join(labels, "id")
        largest = materialize(
            labelled.groupBy("shingle", "component").count().groupBy("shingle")
            .agg(F.max(F.struct("count", F.xxhash64("component", "shingle"), "component")).alias("top"),
                 F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("shingle", F.col("top.component").alias("top")), "open_shingles")
        several = materialize(labelled.join(largest, "shingle"), "open_postings")
        minor = several.where("component != top")
        # Each shingle has a pivot in its largest group; every other document tries a few of them.
        # One with few shingles of its own is nearest to the rest.
        pivots = (several.where("component = top").groupBy("shingle")
                  .agg(F.min(F.struct("before", F.xxhash64("id", "shingle", "top"), "id", "n")).alias("p")))
        tried = F.slice(F.sort_array(F.collect_set(F.struct(F.xxhash64("p.id", "id"), "p.id"))), 1, PIVOTS)
        pairs = (minor.join(pivots, "shingle")
                 .where(_within_reach(F.col("n"), F.col("before"), F.col("p.n"), F.col("p.before"))).groupBy("id").agg(tried.alias("tried"))
                 .select(F.col("id").alias("a"), F.explode("tried.id").alias("b")))
        found = materialize(_verify(pairs, sets), "near_duplicate_links")
        links = found if links is None else links.unionByName(found)
        if found.select("a").distinct().count() * 50 <= minor.select("id").distinct().count():
            break
        labels = materialize(connected_components(sets, "id", _both_ways(links)), "near_duplicate_groups")

    # What few pivots do not settle: documents outside a shingle's largest group against all its others.
    minor = minor.select("shingle", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("before").alias("before_a"),
                         F.col("component").alias("component_a"))
    pairs = (minor.join(several, "shingle")
             .where((F.col("component_a") != F.col("component"))
                    & _within_reach(F.col("n"), F.col("before"), F.col("n_a"), F.col("before_a")))
             .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())
    links = links.unionByName(materialize(_verify(pairs, sets), "near_duplicate_links"))
    return connected_components(sets, "id", _both_ways(links))


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document itself included. Words are runs of anything but ASCII white space,
    with A-Z in lower case. A text of one to four words is a single shingle;
    null and empty texts have none and link with nothing. Rows without an id
    keep a null component unless they link with others. Other columns of
    ``docs`` are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with small_batches(docs.sparkSession):
        members = _classes(rows)
        classes = materialize(members.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                              .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n")), "set_classes")
        groups = materialize(_link_classes(rows, classes).join(classes.select("id", "digest"), "id")
                             .select("digest", "component"), "linked_classes")
    labels = classes.join(groups, "digest", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (members.join(labels, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
