"""Readers and snapshot writers."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from shopfloor.operators.catalog import clean_catalog
from shopfloor.plans import catalog_queries as cq
from shopfloor.sources import snapshots
from shopfloor.sources.tables import read_stock_sheet_csv

# A made-up stock sheet export: quotes, commas, missing-value tokens.
SHEET = '''id,name,group,qty,amount
1,apple,Fruit,10,3.99
2,apple,FRUIT,5.9,7
3,Banana,Fruit,8,2
4,apple,Snacks,4,6
5,extra virgin olive oil,Pantry,2,9
6,"salt, 5"" tin",Pantry,0,1
7,apple,,20,5
,rice,Pantry,3,4
9,,,7,2
10,NA,Pantry,1,1
11,milk,Dairy,,
12,APPLE,fruit,1,8
'''


def test_csv_sheet_keeps_file_order_quotes_and_tokens(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(SHEET)
    raw = read_stock_sheet_csv(spark, str(path))
    rows = {r.line_no: r for r in raw.collect()}
    assert sorted(rows) == list(range(1, 13))
    assert rows[6].item_name == 'salt, 5" tin'
    assert rows[10].item_name == "NA"
    assert rows[7].item_group is None
    clean = {r.line_no: (r.stock, r.price) for r in clean_catalog(raw).collect()}
    assert clean == {1: (10, 3), 2: (5, 7), 3: (8, 2), 4: (4, 6), 5: (2, 9), 6: (0, 1), 7: (20, 5), 12: (1, 8)}


def test_snapshot_roundtrip_is_exact(spark, sf001, tmp_path):
    back = cq.snapshot_roundtrip(spark, sf001, str(tmp_path / "snap"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cq.catalog_ingest(spark, sf001).collect())
    assert snapshots.latest_snapshot(spark, str(tmp_path / "snap" / "parquet"))


def test_batch_writes_happen_once(spark, tmp_path):
    root = str(tmp_path / "batches")
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert snapshots.write_batch_once(df, root, 0) is not None
    assert snapshots.write_batch_once(df, root, 0) is None
    assert snapshots.write_batch_once(df, root, 1) is not None
    assert snapshots.read_batches(spark, root, "k long, v string").count() == 2


def test_new_snapshot_version_wins(spark, tmp_path):
    table = str(tmp_path / "t")
    snapshots.write_snapshot(spark.createDataFrame([(1,)], "k long"), table)
    snapshots.write_snapshot(spark.createDataFrame([(2,)], "k long"), table)
    assert [r.k for r in snapshots.read_snapshot(spark, table).collect()] == [2]


def test_csv_lines_may_be_short_but_not_long(spark, tmp_path):
    short, long = tmp_path / "short.csv", tmp_path / "long.csv"
    short.write_text("id,name,group,qty,amount\n1,apple,Fruit,3,4\n2,pear,Fruit\n")
    long.write_text("id,name,group,qty,amount\n1,apple,Fruit,3,4,5\n")
    rows = {r.item_id: (r.item_name, r.stock, r.price) for r in read_stock_sheet_csv(spark, str(short)).collect()}
    assert rows == {"1": ("apple", "3", "4"), "2": ("pear", None, None)}
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_stock_sheet_csv(spark, str(long)).collect()
    for header in ("id,name,group,qty", "id,name,group,qty,amount,more"):
        short.write_text(f"{header}\n1,apple,Fruit,3\n")
        with pytest.raises((ValueError, Py4JJavaError)):
            read_stock_sheet_csv(spark, str(short)).collect()
