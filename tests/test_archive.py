"""The archive of finished courses: counts, references on both sides and later additions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kitchen_ledger import jobs
from kitchen_ledger.plans import archive, check_sql, quality
from kitchen_ledger.schema import SCHEMAS
from kitchen_ledger.sources.tables import load_dataset
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_counts_match_sql(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    assert_same_rows(jobs.archive_finished_courses(spark, folder), folder, check_sql("archive_finished_courses"))


def _published(monkeypatch):
    """Folders that the job publishes from now on."""
    folders, publish = [], jobs.publish_tables
    monkeypatch.setattr(jobs, "publish_tables", lambda *args: folders.append(publish(*args)) or folders[-1])
    return folders


def test_archiving_in_two_steps_equals_one_and_leaves_no_new_orphans(spark, sf001, monkeypatch):
    folders = _published(monkeypatch)
    jobs.archive_finished_courses(spark, sf001, dt.date(2023, 3, 1))
    second = jobs.archive_finished_courses(spark, folders[0], dt.date(2024, 1, 1), f"{folders[0]}/archive")
    assert second.where("table_name = 'courses' and moved_rows > 0").count() == 1
    again = jobs.archive_finished_courses(spark, folders[1], dt.date(2024, 1, 1), f"{folders[1]}/archive")
    assert again.where("moved_rows + copied_rows > 0").count() == 0
    live, moved, copied = archive.split_archive(load_dataset(spark, sf001), dt.date(2024, 1, 1))
    parts = {"live": (load_dataset(spark, folders[2]), live), "archive": (load_dataset(spark, f"{folders[2]}/archive"), moved | copied)}
    orphans = {tuple(r) for r in quality.orphan_rows(load_dataset(spark, sf001)).collect()}
    for got, want in parts.values():
        for table in SCHEMAS:
            assert got[table].exceptAll(want[table]).isEmpty() and want[table].exceptAll(got[table]).isEmpty(), table
        assert {tuple(r) for r in quality.orphan_rows(got).collect()} <= orphans


def test_tables_are_joined_once_for_both_sides(spark, sf001):
    live, moved, _ = archive.split_archive(load_dataset(spark, sf001), dt.date(2024, 1, 1))
    for df in (live["payment_log"], moved["payment_log"], moved["lessons"]):
        assert "Join" not in df._jdf.queryExecution().executedPlan().toString()
