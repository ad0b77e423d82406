"""Documents stay with the registration that opened them, whatever later rows name."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from kitchen_ledger.schema import SCHEMAS
from kitchen_ledger.streaming import payments, stock

DAY = dt.datetime(2024, 1, 1)


def made_log(seed, n=60):
    """A made-up log: repeated inserts and deletes that often name another registration, late rows and replays."""
    rng = random.Random(seed)
    return [
        (seq, rng.choice(["INSERT", "INSERT", "DELETE"]), rng.randrange(8), rng.randrange(6), DAY + dt.timedelta(hours=8 * seq - rng.choice([0, 0, 300])))
        for seq in range(1, n)
    ]


def walked(log):
    """Live documents, member counts by course and anomalies, one event after the other."""
    live, paid, last, anomalies, newest = {}, Counter(), {}, set(), None
    for seq, op, doc, reg, at in log:
        if newest and at < newest:
            anomalies.add((seq, "late"))
        newest = max(at, newest or at)
        if op == "INSERT":
            if any(r == reg for r, _ in live.values()):
                anomalies.add((seq, "second_document"))
            if doc in live:
                anomalies.add((seq, "duplicate_insert"))
            else:
                live[doc] = reg, seq
                paid[reg] += 1
        elif doc in live:
            reg, _ = live.pop(doc)
            paid[reg] -= 1
        else:
            anomalies.add((seq, "unknown_delete"))
        last[reg] = seq
    return {(d, r, s) for d, (r, s) in live.items()}, {(r, paid[r], paid[r], last[r]) for r in last}, anomalies


def fed(spark, table, batches, run):
    """Results after each of ``batches`` was added to the input and the job was started again."""
    src, work, out = tempfile.mkdtemp(prefix="kl-src-"), tempfile.mkdtemp(prefix="kl-work-"), []
    for batch in batches:
        spark.createDataFrame(batch, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(src)
        out.append([tuple(r) for r in run(src, work).collect()])
    return out


def test_late_rows_correct_their_day_also_after_a_finished_feed(spark):
    row = lambda seq, op, day, hour=0: (seq, op, seq, seq, DAY + dt.timedelta(days=day, hours=hour))
    batches = [
        [row(1, "INSERT", 0), row(2, "INSERT", 20), row(3, "DELETE", 20)],
        # ten days late, once more for the newest day, and rows that were counted before
        [row(5, "INSERT", 10), row(4, "INSERT", 20, 5), row(1, "INSERT", 0), row(130, "DELETE", 0, 9)],
    ]
    day = lambda n: (DAY + dt.timedelta(days=n)).date()
    run = lambda close: lambda s, w: payments.stream_daily_payments(spark, s, w, close_input=close)
    first, second = fed(spark, "payment_log", batches, run(True))
    assert set(first) == {(day(0), 1, 0), (day(20), 1, 1)}
    assert set(second) == {(day(0), 1, 1), (day(10), 1, 0), (day(20), 2, 1)}
    first, second = fed(spark, "payment_log", batches, run(False))
    assert set(first) == {(day(0), 1, 0)} and set(second) == {(day(0), 1, 1), (day(10), 1, 0)}


def test_stock_takes_each_receipt_once(spark):
    receipt = lambda i, kind, n: (i, "receipt", kind, 1, None, n, None, None)
    batches = [[receipt(5, 1, 3), receipt(6, 2, 4), receipt(5, 1, 3)], [receipt(6, 2, 4), receipt(7, 1, 10)]]
    opening = spark.createDataFrame([(1, "stock", 1, 1, None, 100, None, None)], SCHEMAS["equipment_moves"])
    got = fed(spark, "equipment_moves", batches, lambda s, w: stock.stream_stock_levels(spark, s, opening, w))
    assert set(got[0]) == {(1, 1, 1, 103), (6, 2, 1, 4)} and set(got[1]) == {(1, 1, 1, 113), (6, 2, 1, 4)}
