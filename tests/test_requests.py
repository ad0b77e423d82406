"""Profiles, dry-run deletes, merges, payments in batches and chosen placements."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kitchen_ledger import jobs
from kitchen_ledger.plans import analytics, changes, quality
from kitchen_ledger.schema import FOREIGN_KEYS, SCHEMAS
from kitchen_ledger.sources.tables import load_dataset
from tests.oracle import duckdb_rows
from tests.serial_models import assign_serial, payment_walk

LISTS = {"skill_type_ids", "assigned_type_ids"}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(folder, sql):
    return duckdb_rows(folder, sql)[1]


def test_profile_counts_every_column(spark, folder):
    got = {(r.table_name, r.column_name): tuple(r)[2:5] for r in jobs.column_profile(spark, folder).collect()}
    for table, schema in SCHEMAS.items():
        for c in schema.fieldNames():
            sql = f"select count(*), count(*) - count({c}), count(distinct {c}) from {table}"
            assert got.pop((table, c)) == rows(folder, sql)[0], (table, c)
    assert not got


def test_missing_values_are_those_that_must_be_filled(spark):
    made = [(1, "order", 5, 7, None, 1, None, None), (2, "stock", 5, None, None, 1, None, None), (3, None, 5, 7, 8, 1, "x", None)]
    ds = {"equipment_moves": spark.createDataFrame(made, SCHEMAS["equipment_moves"])}
    found = {(r.row_key, r.column_name) for r in quality.missing_values(ds).collect()}
    assert found == {("1", "class_id"), ("1", "lead_time"), ("2", "place_id"), ("3", "move_kind")}
    profile = {r.column_name: r.missing_required for r in quality.column_profile(ds).collect()}
    assert profile["class_id"] == profile["lead_time"] == profile["place_id"] == profile["move_kind"] == 1
    assert profile["recorded_at"] == 0


def test_blockers_name_every_referencing_table(spark, folder):
    blockers, unassigned = defaultdict(set), Counter()
    for child, col, parent, _ in FOREIGN_KEYS:
        if col not in LISTS:
            for (v,) in rows(folder, f"select distinct {col} from {child}"):
                blockers[parent, v].add(child)
    for pid, skills, entries in rows(folder, "select personnel_id, skill_type_ids, assigned_type_ids from instructors"):
        for t in skills or []:
            blockers["instructors", pid].add("skills")
            blockers["course_types", t].add("skills")
        for t in entries or []:
            unassigned["instructors", pid] += 1
            unassigned["course_types", t] += 1
    found = changes.deletion_blockers(load_dataset(spark, folder)).collect()
    parents = {fk[2] for fk in FOREIGN_KEYS}
    assert len(found) == sum(rows(folder, f"select count(*) from {p}")[0][0] for p in parents)
    for r in found:
        key = (r.table_name, r.row_key)
        assert r.blockers == sorted(blockers[key]) and r.deletable == (not blockers[key]), key
        assert r.unassigned == unassigned[key], key


def test_merged_learners_keep_all_rows_and_merge_once(spark):
    # made-up people: 1, 2 and 3 are one through a phone and an e-mail
    people = [(3, "+70000000001", "a@x"), (1, "8 000 000 00 01", "b@x"), (2, "1", " B@X "), (4, "2", "none")]
    learners = spark.createDataFrame([(i, "s", "n", "m", p, e, 0) for i, p, e in people],
                                     "client_id long, surname string, name string, middle_name string, phone_number string, email string, account_number long")
    enrolments = spark.createDataFrame([(1, 10, 1), (2, 10, 3), (3, 11, 2), (4, 10, 4), (5, 10, 99)], "registration_id long, course_id long, client_id long")
    certificates = spark.createDataFrame([(1, 3, 10), (2, 1, 10)], "certificate_id long, client_id long, course_id long")
    persons, after = changes.merge_duplicate_learners({"learners": learners, "enrolments": enrolments, "certificates": certificates})
    assert [r.asDict() for r in persons.collect()] == [
        {"client_id": 1, "records_removed": 2, "enrolments_moved": 2, "certificates_moved": 1, "repeated_courses": 1}
    ]
    assert {r.client_id for r in after["learners"].collect()} == {1, 4}
    assert sorted(r.client_id for r in after["enrolments"].collect()) == [1, 1, 1, 4, 99]
    assert changes.merge_duplicate_learners(after)[0].count() == 0
    for df in (persons, *after.values()):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_cash_flow_fees_follow_the_log(spark, folder):
    events = set(rows(folder, "select seq, op, payment_document_id, registration_id from payment_log"))
    cost = dict(rows(folder, "select registration_id, course_cost from enrolments join courses using (course_id)"))
    total = Counter()
    for op, reg in payment_walk(events, {}):
        total[op] += cost.get(reg, 0)
    spend = rows(folder, "select sum(product_quantity * average_purchase_price + cost_of_delivery) from ingredient_orders")[0][0]
    found = analytics.monthly_cash_flow(load_dataset(spark, folder)).collect()
    assert len({r.month for r in found}) == len(found)
    assert sum(r.fees for r in found) == total["INSERT"]
    assert sum(r.refunds for r in found) == total["DELETE"]
    assert sum(r.ingredients for r in found) == spend
    assert all(r.net == r.fees - r.refunds - r.pay - r.ingredients for r in found)
    payroll = analytics.instructor_payroll_monthly(load_dataset(spark, folder)).agg(F.sum("pay")).first()[0]
    assert abs(float(sum(r.pay for r in found) - payroll)) < 1


def test_chosen_courses_are_placed_in_list_order(spark, folder):
    order = "course_start_date desc, course_id"
    ids = [r[0] for r in rows(folder, f"select course_id from courses order by {order}")]
    requests = spark.createDataFrame(list(enumerate(ids, 1)), "position long, course_id long")
    found = {r.course_id: r for r in jobs.place_courses(spark, folder, requests).collect()}
    placed = assign_serial(folder, order)
    assert {c: found[c].place_id for c in placed} == placed
    assert {r.outcome for c, r in found.items() if c not in placed} <= {"already_placed"}
