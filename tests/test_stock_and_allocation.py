"""Stock and allocation jobs against SQL, serial models and invariants."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from kitchen_ledger import jobs
from kitchen_ledger.plans import check_sql
from kitchen_ledger.plans import stock as plans_stock
from kitchen_ledger.schema import SCHEMAS
from kitchen_ledger.sources.tables import load_dataset
from tests.oracle import assert_same_rows
from tests.serial_models import assign_serial, fulfil_serial

SQL_JOBS = ["eligible_studios", "score_studios", "staffing_load", "merge_stock_receipts"]


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_sql(spark, sf01, job):
    assert_same_rows(getattr(jobs, job)(spark, sf01), sf01, check_sql(job))


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_on_odd_rows(spark, job):
    assert_same_rows(getattr(jobs, job)(spark, _odd()), _odd(), check_sql(job))


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01", "odd"])
def test_fulfil_equals_serial_walk(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    got = {
        (r.equipment_type, r.class_id): (r.outcome, r.stock_before, r.stock_after, r.consumed)
        for r in jobs.fulfil_equipment_orders(spark, folder).collect()
    }
    want, amounts = fulfil_serial(folder)
    assert got == want
    stock = plans_stock.fulfil_orders(load_dataset(spark, folder))[1]
    assert sorted(r.amount_of_equipment for r in stock.collect()) == amounts


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01", "odd"])
def test_assign_studios_equals_one_by_one(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    got = {r.course_id: r.place_id for r in jobs.assign_studios(spark, folder).collect()}
    assert got == assign_serial(folder)


def test_assign_single_takes_best_running_score(spark, sf01):
    row = jobs.assign_studio_single(spark, sf01).collect()[0]
    scored = [
        r for r in jobs.score_studios(spark, sf01).collect()
        if r.course_id == row.course_id and r.running_score is not None
    ]
    best = max(scored, key=lambda r: (r.running_score, -r.place_id))
    assert (row.place_id, row.outcome) == (best.place_id, "assigned")


def _made_up_school(spark, rents: list[str | None]) -> dict:
    """One course and a studio for each of ``rents``, all with stock that costs 7.50."""
    day = dt.date(2024, 1, 1)
    studios = [(n, 0.0, 0.0, 9, rent and Decimal(rent), day, "Свободна") for n, rent in enumerate(rents)]
    rows = {
        "studios": studios,
        "courses": [(1, 1, None, day, 0, Decimal(1), 5)],
        "equipment_moves": [(n, "stock", 3, n, None, 1, None, None) for n in range(len(rents))],
        "equipment_needs": [(1, 3, "projector", 1, 1, Decimal("7.50"), Decimal(0), "1 day")],
    }
    return {table: spark.createDataFrame(made, SCHEMAS[table]) for table, made in rows.items()}
