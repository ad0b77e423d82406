"""Validation jobs against their SQL statements and planted faults."""

from __future__ import annotations

import os
import tempfile

import pytest

from kitchen_ledger import jobs
from kitchen_ledger.plans import check_sql, quality
from kitchen_ledger.schema import SCHEMAS
from kitchen_ledger.sources.publish import read_published
from tests.golden import dataset, golden_rows
from tests.oracle import assert_same_rows

JOBS = ["rule_violations", "duplicate_keys", "orphan_rows"]


@pytest.mark.parametrize("job", JOBS)
def test_quality_job_matches_sql(spark, sf01, job):
    assert_same_rows(getattr(jobs, job)(spark, sf01), sf01, check_sql(job))


@pytest.mark.parametrize("job", JOBS)
def test_quality_job_on_odd_rows(spark, job):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(jobs, job)(spark, odd), odd, check_sql(job))


def test_planted_learner_faults(spark):
    # Made-up learners for the test: each row carries one planted fault.
    rows = [
        (1, "Белов", "Иван", "Юрьевич", "+71234567890", "a@b.c", 1),
        (2, "Белов", "Иван", "Юрьевич", "+7123", "b@b.c", 2),
        (3, "Белов", "Иван", "Юрьевич", "+71234567890\n", "c@b.c", 3),
        (4, "Белов", "Иван", "Юрьевич", "+71234567890", "no-at-sign", 4),
        (5, "Б" * 51, "Иван", "Юрьевич", "+71234567890", "e@b.c", 5),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["learners"])
    got = sorted((r.row_key, r.rule) for r in quality.table_violations(df, "learners").collect())
    assert got == [
        ("2", "phone_number:format"),
        ("3", "phone_number:format"),
        ("4", "email:format"),
        ("5", "surname:length"),
    ]


def test_null_status_passes(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [(1, 0.0, 0.0, 10, Decimal("5.00"), dt.date(2023, 1, 1), None)]
    df = spark.createDataFrame(rows, SCHEMAS["studios"])
    assert quality.table_violations(df, "studios").count() == 0


def test_reload_refuses_dirty_data(spark, sf001):
    rows = jobs.reload_school_dataset(spark, sf001).collect()
    assert len(rows) == 12
    assert any(r.rows_rejected > 0 for r in rows)
    assert not any(r.published for r in rows)


def _stored(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="kl-school-")
    for name, df in dataset(spark, rows).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def published(monkeypatch):
    """Folders of the tables that jobs publish during the test."""
    folders, publish = [], jobs.publish_tables

    def noted(*args):
        folders.append(publish(*args))
        return folders[-1]

    monkeypatch.setattr(jobs, "publish_tables", noted)
    return folders


def _assert_published(spark, folder, rows):
    for name, expected in rows.items():
        got = [tuple(r) for r in read_published(spark, folder, name).collect()]
        assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0]), name


def test_reload_publishes_clean_data_whole(spark, published):
    rows = golden_rows()
    counts = jobs.reload_school_dataset(spark, _stored(spark, rows)).collect()
    assert {r.table_name: r.rows_read for r in counts} == {name: len(r) for name, r in rows.items()}
    assert all(r.published and r.rows_rejected == 0 for r in counts)
    _assert_published(spark, published[0], rows)


def test_quarantine_takes_exactly_the_bad_rows(spark, published):
    rows = golden_rows()
    # made up for the test: a learner with a short phone number, an enrolment of no learner
    rows["learners"].append((5, "Белов", "Иван", "Юрьевич", "+7123", "e@x.ru", 5))
    rows["enrolments"].append((6, 1, 99))
    got = jobs.quarantine_bad_rows(spark, _stored(spark, rows)).collect()
    assert sorted((r.table_name, r.row_key, r.reasons) for r in got) == [
        ("enrolments", "6", ["orphan:client_id"]),
        ("learners", "5", ["phone_number:format"]),
    ]
    _assert_published(spark, published[0], golden_rows())


def test_more_rows_group_keys_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_AT_ONCE", 10)
    studios = spark.range(99).union(spark.range(1)).withColumnRenamed("id", "place_id")
    found = quality.duplicate_keys({"studios": studios})
    assert found.rdd.getNumPartitions() == 11
    assert [tuple(r) for r in found.collect()] == [("studios", "primary", "0", 2)]


def test_references_and_bad_rows_are_looked_up_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_AT_ONCE", 10)
    monkeypatch.setattr(quality, "FEW_BAD_ROWS", 0)
    learners = spark.range(20).withColumnRenamed("id", "client_id")
    enrolments = spark.range(30).selectExpr("id AS registration_id", "id AS client_id", "NULL AS course_id")
    ds = {"learners": learners, "enrolments": enrolments}
    orphans = quality.orphan_row_reasons(ds)
    clean = quality.split_clean(ds, orphans)["enrolments"]
    assert sorted(r.client_id for r in clean.collect()) == list(range(20))
    assert {r.table_name: (r.rows_read, r.rows_rejected) for r in quality.rejected_counts(ds, orphans).collect()} == {
        "learners": (20, 0), "enrolments": (30, 10),
    }
    for df in (quality.orphan_rows(ds), clean):
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in quality.orphan_rows(ds)._jdf.queryExecution().executedPlan().toString()
