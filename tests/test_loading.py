"""Loading valid rows against a plain walk over all tables, row by row."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest

from kitchen_ledger import jobs
from kitchen_ledger.operators import claims
from kitchen_ledger.operators.claims import refused_claims
from kitchen_ledger.plans import loading, quality
from kitchen_ledger.schema import FOREIGN_KEYS, SCHEMAS, UNIQUE_KEYS, primary_key
from kitchen_ledger.session import written
from kitchen_ledger.sources.tables import load_dataset


def walked(ds):
    """Counts per table and keys of the loaded rows, one row at a time."""
    broken = {(r.table_name, r.row_key) for f in (quality.rule_violations, quality.missing_values) for r in f(ds).collect()}
    counts, loaded = {}, {}
    for table in SCHEMAS:
        key = primary_key(table)
        rows = ds[table].collect()
        if table in loading.FEEDS:
            rows = list({r[key]: r for r in rows}.values())
        uniques = [(key,), *(c for t, _, c in UNIQUE_KEYS if t == table)]
        found, taken, ids = Counter(source_rows=len(rows)), set(), set()
        for r in sorted(rows, key=lambda r: r[key]):
            own = {(c, tuple(r[x] for x in c)) for c in uniques if all(r[x] is not None for x in c)}
            refs = [(r[c], p) for t, c, p, _ in FOREIGN_KEYS if t == table and not isinstance(r[c], list) and r[c] is not None]
            if (table, str(r[key])) in broken:
                found["rule"] += 1
            elif any(value not in loaded[parent] for value, parent in refs):
                found["parent"] += 1
            elif own & taken:
                found["taken"] += 1
            else:
                found["loaded_rows"] += 1
                taken |= own
                ids.add(r[key])
        loaded[table] = ids
        counts[table] = tuple(found[c] for c in ("source_rows", *loading.REASONS, "loaded_rows"))
    return counts, loaded


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_load_equals_a_walk_and_loads_again_in_full(spark, where, monkeypatch):
    folders, publish = [], jobs.publish_tables
    monkeypatch.setattr(jobs, "publish_tables", lambda *args: folders.append(publish(*args)) or folders[-1])
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    counts = {r[0]: tuple(r[1:]) for r in jobs.load_valid_rows(spark, folder).collect()}
    want, ids = walked(load_dataset(spark, folder))
    assert counts == want and sum(c[2] for c in counts.values()) > 0
    result = load_dataset(spark, folders[0])
    for table in SCHEMAS:
        assert {r[0] for r in result[table].select(primary_key(table)).collect()} == ids[table]
        away = spark.read.parquet(f"{folders[0]}/rejected/{table}.parquet")
        assert Counter(r.reason for r in away.collect()) == Counter({k: n for k, n in zip(loading.REASONS, counts[table][1:4]) if n})
    before = {r.personnel_id: r.skill_type_ids for r in load_dataset(spark, folder)["instructors"].collect()}
    for r in result["instructors"].collect():
        old = before[r.personnel_id]
        assert r.skill_type_ids == (None if old is None else [t for t in old if t in ids["course_types"]])
    again = jobs.load_valid_rows(spark, folders[0]).collect()
    assert all(r.source_rows == r.loaded_rows == counts[r.table_name][4] for r in again)


def test_refused_rows_leave_their_other_keys_free(spark):
    rng = random.Random(4)
    pick = lambda n: None if rng.random() < 0.05 else rng.randrange(n)
    # one value of the first key on a third of the rows, and a chain in which every second row is refused
    rows = [(k, 0 if k % 3 == 0 else pick(150), pick(200)) for k in range(300)]
    rows += [(1000 + k, 5000 + (k + 1) // 2, 6000 + k // 2) for k in range(9)]
    want, taken = set(), set()
    for turn, a, b in rows:
        own = {(k, v) for k, v in (("a", a), ("b", b)) if v is not None}
        if own & taken:
            want.add(turn)
        else:
            taken |= own
    df = spark.createDataFrame(rows, "turn long, a long, b long").repartition(5)
    got = [r.turn for r in refused_claims(df, "turn", [("a",), ("b",)]).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert refused_claims(df.limit(0), "turn", [("a",)]) is None


def test_rows_without_a_shared_key_are_neither_stored_nor_looked_up(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(claims, "written", lambda df, job: stored.append(df.columns) or written(df, job))
    assert refused_claims(spark.range(9).selectExpr("id turn", "id a"), "turn", [("a",)]) is None
    assert stored == [["key", "value"]]
    assert refused_claims(spark.range(9).selectExpr("id turn"), "turn", []) is None


def test_rows_stay_in_place_while_their_references_are_checked(spark, monkeypatch):
    plans = {}

    def kept(df, job):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, job)

    monkeypatch.setattr(loading, "written", kept)
    lessons = spark.range(100000).withColumnRenamed("id", "class_id")
    made = [(n, "salt", 1, Decimal(1), "1 days", dt.datetime(2024, 1, 1), Decimal(1), ref) for n, ref in enumerate([5, 5, -1, None])]
    orders = spark.createDataFrame(made, SCHEMAS["ingredient_orders"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        rows, numbers = loading._judged(orders, "ingredient_orders", {"lessons": lessons})
        assert {r.product_id: r.reason for r in rows.collect()} == {0: None, 1: None, 2: "parent", 3: "rule"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert numbers == {"source_rows": 4, "rule": 1, "parent": 1, "taken": 0}
    assert "hashpartitioning" not in plans[*orders.columns, "reason", "__turn"]


def test_empty_table_is_counted(spark):
    empty = spark.createDataFrame([], SCHEMAS["payment_log"])
    rows, numbers = loading._judged(empty, "payment_log", {"enrolments": spark.range(3).withColumnRenamed("id", "registration_id")})
    assert rows.count() == 0 and numbers == {"source_rows": 0, "rule": 0, "parent": 0, "taken": 0}
