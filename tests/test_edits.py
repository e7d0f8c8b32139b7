"""Catalog edits give the same catalog as applying them one at a time."""

from __future__ import annotations

import random

from shopfloor.operators.edits import apply_edits, judge_edits
from shopfloor.plans import jobs
from shopfloor.schemas import CATALOG, CATALOG_EDITS

FIELDS = ["item_id", "item_name", "item_group", "stock", "price"]
MISSING = {None, "", "NA"}


def _valid(record):
    if any(record[f] in MISSING for f in ("item_id", "item_name", "stock", "price")):
        return None
    try:
        numbers = {f: int(float(record[f])) for f in ("stock", "price")}
    except ValueError:
        return None
    return record | numbers | {"item_group": None if record["item_group"] in MISSING else record["item_group"]}


def _one_by_one(catalog_rows, edits):
    records = {r[0]: dict(zip(FIELDS, r[1:])) for r in catalog_rows}
    rejected = set()
    for edit_id, action, line_no, *values in sorted(edits, key=lambda e: e[0]):
        action, fields = (action or "").lower(), dict(zip(FIELDS, values))
        current = records.get(line_no)
        if action == "create" and line_no is not None and current is None and _valid(fields):
            records[line_no] = _valid(fields)
        elif action == "update" and current and _valid(current | {k: v for k, v in fields.items() if v is not None}):
            records[line_no] = _valid(current | {k: v for k, v in fields.items() if v is not None})
        elif action == "delete" and current:
            del records[line_no]
        else:
            rejected.add(edit_id)
    return sorted(((n, *(r[f] for f in FIELDS)) for n, r in records.items()), key=lambda r: r[0]), rejected


def test_edits_match_sequential_application(spark):
    rng = random.Random(11)
    # Made-up catalog lines and edits, some with unreadable numbers.
    catalog_rows = [(i, f"id{i}", f"item {i}", rng.choice(["Dairy", None]), rng.randint(-2, 9), rng.randint(1, 9))
                    for i in range(1, 40)]
    edits = []
    for edit_id in range(1, 600):
        action = rng.choice(["create", "CREATE", "update", "Update", "delete", " delete", None])
        texts = [[f"x{edit_id}", "NA"], [f"name {edit_id}", ""], ["Pantry", "NA"], ["7", "3.9", "1,200"], ["3", "free", "4,99"]]
        values = [rng.choice([t[0], t[0], rng.choice(t), None if action and action.lower() == "update" else t[0]]) for t in texts]
        edits.append((edit_id, action, rng.choice([None, *range(1, 50)]), *values))
    catalog = spark.createDataFrame(catalog_rows, CATALOG)
    judged = judge_edits(catalog, spark.createDataFrame(edits, CATALOG_EDITS))
    expected, rejected = _one_by_one(catalog_rows, edits)
    assert {r.edit_id for r in judged.where("reason is not null").collect()} == rejected
    assert sorted((tuple(r) for r in apply_edits(catalog, judged).collect()), key=lambda r: r[0]) == expected


def test_edit_job_publishes_a_new_catalog(spark, tmp_path):
    folder, out = tmp_path / "tables", tmp_path / "out"
    # A made-up sheet of two lines and five edits.
    text = "line_no long, item_id string, item_name string, item_group string, stock string, price string"
    spark.createDataFrame([(1, "a", "milk", "Dairy", "5", "2"), (2, "b", "rice", "Pantry", "4", "3")], text) \
        .write.parquet(f"{folder}/stock_list.parquet")
    spark.createDataFrame([(1, "create", 3, "c", "fig", "Fruit", "6", "1.9"), (2, "update", 1, None, None, None, "9", None),
                           (3, "delete", 2, None, None, None, None, None), (4, "update", 1, None, None, None, "1,200", None),
                           (5, "update", 1, None, None, None, None, "free")], CATALOG_EDITS) \
        .write.parquet(f"{folder}/catalog_edits.parquet")
    written = jobs.run_edits(spark, str(folder), str(out))
    assert sorted(map(tuple, spark.read.parquet(written["catalog"]).collect())) == [
        (1, "a", "milk", "Dairy", 9, 2), (3, "c", "fig", "Fruit", 6, 1)]
    assert {r.edit_id: r.reason for r in spark.read.parquet(written["rejected_edits"]).collect()} == {
        4: "bad_value", 5: "bad_value"}
    again = jobs.run_edits(spark, str(folder), str(out), catalog_table=f"{out}/catalog")
    assert again["catalog"] != written["catalog"]
