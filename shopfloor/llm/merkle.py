"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of one group (its source), in the order of
their ids, form a tree of fixed fanout; the groups' roots, in the order of the
groups, form the tree above. A row's proof lists the digests beside its path, so
a copy of the row can be checked against the published root alone.

Leaves are dealt into aligned blocks of ``fanout ** height``. Each block hashes
its own subtree. Blocks then exchange subtree roots as in a butterfly network:
in each round, every block gets the roots beside its own from one block of each
neighbouring subtree and hashes the ancestor for itself. After the last round
every block knows its whole way up, so nothing has to be passed down again, and
a group of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.ordering import with_global_position
from shopfloor.session import materialize

FANOUT = 16
HEIGHT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before:string,after:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as byte count, colon and text, or a dash if null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _subtree(leaves: list[str], alone: bool, fanout: int, height: int) -> list[list[str]]:
    """All levels of one block; a block that is a whole tree ends where one node is left."""
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= height:
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)])
    return levels


def _block_roots(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree, block, blocks = (table[c][0].as_py() for c in ("tree", "block", "blocks"))
        top = _subtree(table["digest"].to_pylist(), blocks == 1, fanout, height)[-1][0]
        return pa.table({"tree": [tree], "block": [block], "blocks": [blocks], "digest": [top]})

    return (nodes.select("tree", "block", "blocks", "position", "digest").groupBy("tree", "block")
            .applyInArrow(root, "tree long, block long, blocks long, digest string"))


def _exchange(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks whose trees have several subtrees of ``span`` blocks swap the roots of these.

    The last subtree can have fewer blocks; its blocks then answer in turn.
    """
    group = F.floor(F.col("block") / (span * fanout)) * fanout
    last = F.least(group + fanout - 1, F.floor((F.col("blocks") - 1) / span))
    start = F.col("subtree") * span
    asked = (blocks.where(F.col("blocks") > span)
             .select("tree", "block", "blocks", F.explode(F.sequence(group, last)).alias("subtree"))
             .select("tree", "block", "subtree",
                     (start + F.col("block") % span % F.least(F.lit(span), F.col("blocks") - start)).alias("peer")))
    own = F.floor(F.col("block") / span)
    roots = blocks.select("tree", F.col("block").alias("peer"), "digest")
    met = (asked.join(roots, ["tree", "peer"]).groupBy("tree", "block")
           .agg(F.array_sort(F.collect_list(F.struct("subtree", "digest"))).alias("roots")))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("roots", keep), lambda r: r["digest"]), "")

    step = F.struct(joined(lambda r: r["subtree"] < own).alias("before"), joined(lambda r: r["subtree"] > own).alias("after"))
    met = met.select("tree", "block", step.alias("step"), F.sha2(joined(lambda r: F.lit(True)), 256).alias("parent"))
    return (blocks.join(met, ["tree", "block"], "left")
            .select("tree", "block", "blocks", F.coalesce("parent", "digest").alias("digest"),
                    F.when(F.col("step").isNull(), F.col("path")).otherwise(F.concat("path", F.array("step"))).alias("path")))


def _block_paths(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """tree, block, root of the tree, and the steps from the block's root to it."""
    blocks = materialize(_block_roots(nodes, fanout, height)
                         .withColumn("path", F.array().cast(_STEPS)), "block_roots")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    span = 1
    while span < most:
        blocks = materialize(_exchange(blocks, span, fanout), "block_roots")
        span *= fanout
    return blocks.select("tree", "block", F.col("digest").alias("root"), "path")


def _with_proofs(nodes: DataFrame, paths: DataFrame, keep: Sequence[str], fanout: int, height: int) -> DataFrame:
    """The ``keep`` columns of every node with the other columns of ``paths`` and its own ``proof``."""
    given = [c for c in paths.columns if c not in ("tree", "block", "path")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in
                       [nodes.schema[c] for c in keep] + [paths.schema[c] for c in given]) + f", proof {_STEPS}"

    def prove(members: pa.Table, above: pa.Table) -> pa.Table:
        members = members.sort_by("position")
        n = members.num_rows
        levels = _subtree(members["digest"].to_pylist(), members["blocks"][0].as_py() == 1, fanout, height)
        before, after, picks = [], [], []
        for depth, nodes_here in enumerate(levels[:-1]):
            picks.append(len(before) + np.arange(n) // fanout ** depth)
            for i in range(len(nodes_here)):
                run = i - i % fanout
                before.append("".join(nodes_here[run:i]))
                after.append("".join(nodes_here[i + 1:run + fanout]))
        for step in above["path"][0].as_py():
            picks.append(np.full(n, len(before)))
            before.append(step["before"])
            after.append(step["after"])
        order = pa.array(np.column_stack(picks).ravel() if picks else np.array([], dtype=np.int64))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()).take(order), pa.array(after, pa.string()).take(order)],
                                           ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(picks), pa.int32()), steps)
        columns = {c: members[c] for c in keep} | {c: pa.array([above[c][0].as_py()] * n, above[c].type) for c in given}
        return pa.table(columns | {"proof": proof})

    return (nodes.select("tree", "block", "blocks", "position", "digest", *[c for c in keep if c != "digest"])
            .groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(prove, schema))


def _in_blocks(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Nodes with ``tree``, ``position`` and ``size`` of the tree, dealt into aligned blocks."""
    leaves = fanout ** height
    return nodes.withColumns({"block": F.floor(F.col("position") / leaves), "blocks": F.ceil(F.col("size") / leaves)})


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", order: str = "doc_id",
                   received: Sequence[str] | None = None, fanout: int = FANOUT, height: int = HEIGHT) -> DataFrame:
    """Leaf, roots and proof of every row: ``order``, leaf, subroot, root, proof.

    ``received`` names the columns that hold the same fields as they arrived
    elsewhere; their digest is then given as ``received_leaf``, to be folded
    with ``proof``. ``proof`` has one step per level: the digests before and
    after the path. Groups follow their UTF-8 bytes, a null group comes first;
    in a group, rows follow ``order`` (null first), then their digest. Rows that
    are repeated are leaves of their own. A tree of one node has that node as its
    root, and an empty table gives no rows. Other columns are not read.
    """
    digests = [row_digest([F.col(f) for f in fields]).alias("digest"),
               row_digest([F.col(f) for f in received or fields]).alias("received_leaf")]
    leaves = with_global_position(docs.select(F.col(order).alias("id"), F.col(group).cast("string").alias("member_of"), *digests),
                                  [F.col("member_of").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"),
                                   F.col("received_leaf")], "number")
    trees = materialize(leaves.groupBy("member_of").agg(F.min("number").alias("tree"), F.count("*").alias("size")), "trees")
    named = trees.withColumnRenamed("member_of", "name")
    nodes = _in_blocks(leaves.join(named, F.col("member_of").eqNullSafe(F.col("name")))
                       .withColumn("position", F.col("number") - F.col("tree")), fanout, height)
    paths = _block_paths(nodes, fanout, height)

    # Trees are numbered by their first leaf, so they are in the order of the groups.
    subroots = (with_global_position(paths.where("block = 0").select(F.col("tree").alias("below"), F.col("root").alias("digest")),
                                     [F.col("below")], "number")
                .select("below", "digest", (F.col("number") - 1).alias("position"), F.lit(0).cast("long").alias("tree"),
                        F.lit(trees.count()).alias("size")))
    tops = _in_blocks(subroots, fanout, height)
    upper = (_with_proofs(tops, _block_paths(tops, fanout, height), ["below"], fanout, height)
             .select(F.col("below").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("upper")))
    whole = (paths.join(upper, "tree")
             .select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "upper").alias("path")))
    proven = _with_proofs(nodes, whole, ["id", "digest", "received_leaf"], fanout, height)
    return proven.select(F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                         *(["received_leaf"] if received else []))


def verify_rows(docs: DataFrame, received: Sequence[str], fields: Sequence[str] = FIELDS, **shape) -> DataFrame:
    """Check rows as received against the manifest of the rows as published, in digests.

    doc_id, leaf, subroot, root, proof_sha256, folded_root (from the received
    row and the published proof) and verified, which says whether it is the root.
    """
    folded = build_manifest(docs, fields, received=received, **shape).withColumn(
        "folded_root", fold_proof(F.col("received_leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
