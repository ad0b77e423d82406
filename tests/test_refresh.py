"""The nightly refresh publishes every table and report of the night."""

from __future__ import annotations

from kitchen_ledger import jobs
from kitchen_ledger.plans import quality, refresh
from kitchen_ledger.schema import TABLE_NAMES
from kitchen_ledger.session import written
from kitchen_ledger.sources.tables import load_dataset


def test_nightly_refresh_publishes_everything(spark, sf001):
    got = {r.table_name: r.rows for r in jobs.nightly_school_refresh(spark, sf001).collect()}
    for name in TABLE_NAMES:
        assert name in got
    assert got["quarantine"] >= jobs.quarantine_bad_rows(spark, sf001).count()
    assert got["course_profit"] > 0 and got["placements"] > 0
    assert got["payments"] > 0


def test_published_tables_have_no_orphans(spark, sf001):
    def stage(step, tables):
        return {name: written(df, "stage") for name, df in tables.items()}

    out = refresh.nightly_refresh(spark, load_dataset(spark, sf001), stage)
    assert quality.orphan_rows({name: out[name] for name in TABLE_NAMES if name in out}).count() == 0


def test_tables_without_bad_rows_are_not_written_again(spark, sf001):
    steps = {}

    def stage(step, tables):
        steps[step] = set(tables)
        return {name: written(df, "stage") for name, df in tables.items()}

    ds = load_dataset(spark, sf001)
    out = refresh.nightly_refresh(spark, ds, stage)
    bad = {r.table_name for r in out["quarantine"].select("table_name").distinct().collect()}
    cleaned = [tables for step, tables in steps.items() if step.startswith("clean")]
    assert set().union(*cleaned) == bad
    assert all(tables < set(TABLE_NAMES) for tables in cleaned[1:])
