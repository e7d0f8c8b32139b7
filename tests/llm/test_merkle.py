"""The Merkle manifest against a recursive version on small trees of several blocks."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shopfloor.llm.merkle import FIELDS, verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, digest string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root and, for each node, the siblings of its path as strings of digests around it."""
    proofs, above, at = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(above) > 1:
        for proof, i in zip(proofs, at):
            run = i - i % fanout
            proof.append(("".join(above[run:i]), "".join(above[i + 1:run + fanout])))
        above = [h(*above[i:i + fanout]) for i in range(0, len(above), fanout)]
        at = [i // fanout for i in at]
    return above[0], proofs


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], h(*map(written, row[:5])), h(*map(written, (*row[:4], row[5])))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        leaves = sorted(groups[source], key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1], leaf[2]))
        trees.append((leaves, *grow([leaf[1] for leaf in leaves], fanout)))
    if not trees:
        return []
    root, tops = grow([t[1] for t in trees], fanout)
    found = []
    for (leaves, subroot, proofs), top in zip(trees, tops):
        for (doc_id, leaf, received), proof in zip(leaves, proofs):
            node = received
            for before, after in proof + top:
                node = h(before, node, after)
            found.append((doc_id, leaf, subroot, root, h(*[b + a for b, a in proof + top]), node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("fanout,height", [(2, 1), (3, 1), (16, 3)])
def test_manifest_equals_recursive_trees(spark, fanout, height):
    # Made-up rows: a group over many blocks, groups of one row, null values, a repeated row, texts that were changed.
    rows = [(i, f"s{i % 3 if i % 2 else 0}", "en", i, f"Text é {i}", f"Text é {i}" if i % 5 else "text", "x", "y") for i in range(43)]
    rows += [(None, None, None, None, None, None, "x", None), (7, "é", None, 0, "", "", None, "y"), (9, "Z", "de", None, None, "", None, "y"),
             (3, "s0", "en", 3, "A", "A", None, None), (3, "s0", "en", 3, "A", "A", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = verify_rows(docs, [*FIELDS[:-1], "received"], fanout=fanout, height=height)
    assert sorted([tuple(r) for r in found.collect()], key=str) == expected(rows, fanout)


def test_empty_table_has_no_leaves(spark):
    assert verify_rows(spark.createDataFrame([], SCHEMA), [*FIELDS[:-1], "received"]).collect() == []
