"""The stages of the corpus pipeline on made-up documents with repeated rows."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, drop_copies, drop_near_duplicates

#: Columns that stages use themselves.
CLASHING = ["row_number", "score", "predicted", "held_out", "items", "spans", "n_words", "clean_text", "key", "hash"]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(1, "same"), (2, "SAME"), (2, "SAME"), (3, long), (4, long + " end"), (5, None), (6, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = drop_copies(spark, docs, "")
    assert sorted(r.doc_id for r in exact.collect()) == [2, 3, 4, 5, 6]
    near = drop_near_duplicates(spark, docs.where("doc_id > 2"), "")
    assert near.columns == docs.columns and sorted(r.doc_id for r in near.collect()) == [3, 5, 6]


def test_rows_are_dropped_one_by_one_where_ids_repeat_or_are_missing(spark):
    long = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"v{i}" for i in range(80))

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)

    assert left(drop_copies, [(2, "A"), (2, "B"), (3, "A"), (None, "C"), (None, "C"), (None, "B"), (4, "D"), (4, "D")]) == [
        (2, "B"), (3, "A"), (4, "D"), (None, "C")]
    assert left(drop_near_duplicates, [
        (None, long + " stop"), (2, long + " end"), (2, "unlike"), (1, long), (None, other), (None, other + " end"),
        (5, None)]) == [(1, long), (2, "unlike"), (5, None), (None, other)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels (the word "vile" is toxic) and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 5 == 0), 1) for i in range(100, 140)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(f"b{i}" for i in range(12)))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in rows], schema)


def test_stages_decide_and_leave_columns_with_clashing_names_alone(spark, tables):
    item = " ".join(f"b{i}" for i in range(12))
    rows = [(i, f"{'vile' if i % 5 == 0 else 'kind'} text{i}") for i in range(100, 140)]
    rows += [(1, f"before {item} after"), (2, item), (3, None), (4, "short"), (5, "SHORT"), (None, "no id")]
    docs = documents(spark, rows)
    for name, stage in STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
        docs = after
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {1, 3, 5, None, *(i for i in range(100, 140) if i % 5)}
    assert "b5" not in left[1].text and left[1].n_chars == len(left[1].text)
    assert all(r[c] == f"{c} {i}" for i, r in left.items() for c in CLASHING)
    pieces = STAGES[-1][1](spark, docs, tables).collect()
    assert {p.doc_id for p in pieces} == set(left)


@pytest.mark.parametrize("name,stage", STAGES)
def test_stages_take_an_empty_table(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0
