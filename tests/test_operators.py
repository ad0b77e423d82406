"""Operators against plain (unsplit) Spark windows and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from kitchen_ledger.operators.components import min_label_components
from kitchen_ledger.operators.first_rows import first_rows
from kitchen_ledger.operators.ids import dense_rank_from
from kitchen_ledger.operators.intervals import overlapping_pairs
from kitchen_ledger.operators.scan import previous_row, running, seq_bucket


def _frame(spark, n=400, keys=3, seed=1):
    # Made-up rows: one key holds most of them, as a hot key would.
    rng = random.Random(seed)
    rows = [(0 if rng.random() < 0.7 else rng.randint(1, keys), i, rng.randint(-5, 9)) for i in range(n)]
    return spark.createDataFrame(rows, "k long, seq long, v long")


def test_running_equals_plain_windows(spark):
    df = _frame(spark)
    got = running(
        df, ["k"], ["seq"], seq_bucket(F.col("seq"), 16),
        {"s": ("sum", "v"), "m": ("min", "v"), "x": ("max", "v", False)},
    )
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select(
        "k", "seq", "v",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.min("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("x"),
    )
    cols = ["k", "seq", "v", "s", "m", "x"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_previous_row_equals_lag(spark):
    df = _frame(spark, seed=2)
    got = previous_row(df, ["k"], ["seq"], seq_bucket(F.col("seq"), 8), ["v", "seq"])
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select("k", "seq", F.lag("v").over(w).alias("prev_v"), F.lag("seq").over(w).alias("prev_seq"))
    cols = ["k", "seq", "prev_v", "prev_seq"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        start = rng.randint(0, 10_000)
        rows.append((rng.randint(0, 3), i, start, start + rng.choice([0, 1, 5, 30, 200, 3000, 20000])))
    df = spark.createDataFrame(rows, "k long, id long, s long, e long")
    got = {(r.k, min(r.a_id, r.b_id), max(r.a_id, r.b_id)) for r in overlapping_pairs(df, "k", "id", "s", "e", base=10).collect()}
    want = {
        (a[0], min(a[1], b[1]), max(a[1], b[1]))
        for a in rows for b in rows
        if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3] and a[3] > a[2] and b[3] > b[2]
    }
    assert got == want


def test_dense_keys_are_consecutive_in_order(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "x long").repartition(5)
    got = dense_rank_from(df, ["x"], "id", F.lit(1000)).collect()
    assert sorted((r.x, r.id) for r in got) == [(x, 1001 + x) for x in range(101)]


def test_numbers_stay_consecutive_over_many_rows_with_a_payload(spark):
    n = 2_000_000
    df = spark.range(n).select(
        (F.xxhash64("id") % 1000).alias("x"), F.concat(F.lit("payload "), F.sha2(F.col("id").cast("string"), 256)).alias("p")
    )
    got = dense_rank_from(df, ["x"], "id", F.lit(0)).agg(
        F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id")
    )
    assert tuple(got.first()) == (n, n, 1, n)


def test_a_long_chain_settles_into_one_component(spark):
    # record i shares key i with record i + 1; ids are scattered along the chain
    n = 1500
    place = lambda i: (i * 7919) % 10007
    rows = [(place(i), k) for i in range(n) for k in (i, i + 1)] + [(20000, -1)]
    got = dict(min_label_components(spark.createDataFrame(rows, "record long, key long")).collect())
    assert len(got) == n + 1 and got.pop(20000) == 20000
    assert set(got.values()) == {min(place(i) for i in range(n))}


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_first_rows_of_each_key(spark, block):
    rng = random.Random(block)
    # one key holds most rows; some take none, some more than they have
    take = {0: 150, 1: 3, 2: 0, 3: 10_000, 4: -2}
    rows = [(rng.choice([0, 0, 0, 0, 1, 2, 3, 4]), rng.randrange(20), i) for i in range(500)] + [(None, 1, 900)]
    df = spark.createDataFrame([(k, take.get(k), v, i) for k, v, i in rows], "k long, n long, v long, i long")
    want = {r for k, n in take.items() for r in sorted((r for r in rows if r[0] == k), key=lambda r: r[1:])[: max(n, 0)]}
    got = [(r.k, r.v, r.i) for r in first_rows(df, "k", "n", ["v", "i"], block).collect()]
    assert len(got) == len(want) and set(got) == want
