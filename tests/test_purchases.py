"""Purchases for lesson requirements against a walk through one request after the other."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kitchen_ledger import jobs
from kitchen_ledger.plans import purchases
from kitchen_ledger.schema import SCHEMAS
from tests.oracle import duckdb_rows
from tests.serial_models import buy_serial

COLUMNS = ["outcome", "stock_before", "stock_after", "bought", "orders_removed"]


def model(folder, requests):
    rows = lambda sql: duckdb_rows(folder, sql)[1]
    places = dict(rows("select class_id, place_id from lessons join courses using (course_id)"))
    stock = defaultdict(list)
    amounts = "select distinct move_id, equipment_type, place_id, amount_of_equipment from equipment_moves where move_kind = 'stock' order by move_id"
    for _, kind, place, n in rows(amounts):
        stock[kind, place].append(n)
    orders = rows("select distinct move_id, equipment_type, class_id, place_id, amount_of_equipment from equipment_moves where move_kind = 'order'")
    return buy_serial(requests, places, stock, [tuple(o) for o in orders])


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01", "odd"])
def test_purchases_equal_a_serial_walk(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    needs = duckdb_rows(folder, """
        select equipment_id, equipment_type, class_id, amount_of_equipment
        from equipment_needs left join lessons using (class_id) order by start_date_time nulls last, equipment_id""")[1]
    want, _, _ = model(folder, [n[1:] for n in needs])
    got = {r.equipment_id: tuple(r)[1:] for r in jobs.buy_equipment_for_lessons(spark, folder).collect()}
    assert got == {n[0]: w for n, w in zip(needs, want)}


purchase = st.tuples(st.one_of(st.just(purchases.UNCAPPED), st.integers(-5, 30)), st.integers(-10, 15))


@given(st.lists(purchase, max_size=12), st.integers(-10, 40))
def test_an_effect_equals_its_purchases(run, stock):
    effect, walked = purchases.Effect(), stock
    for need, units in run:
        effect, walked = effect.then(need, units), purchases.bought(walked, need, units)
    assert effect.on(stock) == walked


@pytest.mark.parametrize("run", [purchases.RUN, 7])
def test_a_busy_studio_is_worked_off_in_runs(spark, run):
    rng = random.Random(3)
    # one studio holds most lessons; needs differ and some orders are negative
    places = {k: None if k % 50 == 49 else 1 if k % 4 else 2 for k in range(300)}
    stock = {(5, 1): [4, 9, 1000], (6, 1): [0], (5, 2): [30]}
    orders = [(k, rng.choice([5, 5, 6, 7]), rng.randrange(300), rng.choice([1, 1, 2]), rng.randrange(-6, 12)) for k in range(2000)]
    requests = [(rng.choice([5, 5, 6, 7]), rng.randrange(310), rng.choice([None, rng.randrange(60)])) for _ in range(400)]
    rows = [(t, p, a) for (t, p), amounts in stock.items() for a in amounts]
    moves = [(10_000 + k, "stock", t, p, None, a, None, None) for k, (t, p, a) in enumerate(rows)]
    moves += [(k, "order", t, p, c, n, None, None) for k, t, c, p, n in orders]
    ds = {
        "equipment_moves": spark.createDataFrame(moves + moves[:50], SCHEMAS["equipment_moves"]),
        "lessons": spark.createDataFrame([(c, c) for c in places], "class_id long, course_id long"),
        "courses": spark.createDataFrame(list(places.items()), "course_id long, place_id long"),
    }
    asked = spark.createDataFrame([(k, *r) for k, r in enumerate(requests)], "position long, equipment_type long, class_id long, needed long")
    outcomes, new_stock, pending = purchases.buy_equipment(ds, asked, run)
    want, left, open_orders = buy_serial(requests, places, stock, orders)
    assert [tuple(r) for r in outcomes.orderBy("position").select(*COLUMNS).collect()] == want
    amounts = new_stock.orderBy("available_equipment_id").collect()
    assert [r.amount_of_equipment for r in amounts] == [a for rows in left.values() for a in rows]
    assert {r.move_id for r in pending.collect()} == {o[0] for o in open_orders}


def test_only_chosen_requirements_are_bought(spark, sf001):
    needs = duckdb_rows(sf001, "select equipment_type, class_id from equipment_needs order by 1 limit 3")[1]
    # the last pair is required by no lesson
    chosen = spark.createDataFrame([*needs, (needs[0][0], -1)], "equipment_type long, class_id long")
    got = jobs.buy_equipment(spark, sf001, chosen)
    assert {(r.equipment_type, r.class_id) for r in got.collect()} == {*needs, (needs[0][0], -1)}
    assert got.where(F.col("equipment_id").isNull()).count() == 1
