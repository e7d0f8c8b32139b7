"""Batch jobs write snapshot outputs; running them again replaces, never duplicates."""

from __future__ import annotations

from pathlib import Path

import pytest

from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import jobs
from shopfloor.plans import member_queries as mq
from shopfloor.sources import snapshots
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("jobs_shop")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_checkout_job_outputs_and_rerun(spark, shop, tmp_path):
    out = str(tmp_path / "out")
    first = jobs.run_checkout(spark, shop, out)
    second = jobs.run_checkout(spark, shop, out)
    assert first["order_outcomes"] != second["order_outcomes"]
    latest = snapshots.read_snapshot(spark, f"{out}/order_outcomes")
    assert _rows(latest) == _rows(kq.order_outcomes(spark, shop))
    assert _rows(snapshots.read_snapshot(spark, f"{out}/stock")) == _rows(kq.stock_commit_allocated(spark, shop))
    assert _rows(snapshots.read_snapshot(spark, f"{out}/catalog_rejects").select("line_no")) == [(13,)]
    settled = snapshots.read_snapshot(spark, f"{out}/settled_attempts")
    # Attempts after an order's first success are not part of the settled output.
    assert (2, 6) not in {(r.order_id, r.seq) for r in settled.collect()}


def test_membership_job_is_idempotent(spark, shop, tmp_path):
    out = str(tmp_path / "members")
    jobs.run_membership(spark, shop, out)
    jobs.run_membership(spark, shop, out, roster_table=f"{out}/member_roster")
    roster = snapshots.read_snapshot(spark, f"{out}/member_roster")
    assert roster.count() == roster.select("signup_id").distinct().count()
    assert _rows(roster) == _rows(mq.membership_enrolment(spark, shop))


def test_catalog_job_publishes_profiles(spark, shop, tmp_path):
    written = jobs.run_catalog(spark, shop, str(tmp_path / "catalog"))
    assert set(written) == {"catalog", "catalog_rejects", "null_counts", "schema_profile", "group_item_counts"}
    counts = [tuple(r) for r in jobs.catalog_summary_job(spark, shop, str(tmp_path / "again")).collect()]
    assert counts == [("FRUIT", 1), ("Fruit", 2), ("Pantry", 2), ("Snacks", 1), ("fruit", 1)]


def test_snapshot_files_are_compressed_with_zstd(spark, tmp_path):
    folder = snapshots.write_snapshot(spark.range(3), str(tmp_path / "numbers"))
    files = [f.name for f in Path(folder).glob("*.parquet")]
    assert files and all(".zstd." in name for name in files)
