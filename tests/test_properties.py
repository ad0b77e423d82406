"""Property tests: set-at-a-time plans equal one-step-at-a-time models on
random small schools (made up by the generator below)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from kitchen_ledger.plans import stock
from kitchen_ledger.schema import SCHEMAS, TABLE_NAMES
from kitchen_ledger.sources.tables import load_dataset
from tests.serial_models import fulfil_serial

RENTED, FREE = "Арендована", "Свободна"


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    return pa.string()


def write_school(rows: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="kl-prop-")
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        data = rows.get(name, [])
        cols = {f.name: [r[i] for r in data] for i, f in enumerate(schema.fields)}
        pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))
    return folder


D0 = dt.date(2023, 1, 1)


@st.composite
def fulfil_school(draw):
    n_studios = draw(st.integers(1, 4))
    courses = [
        (c, 1, draw(st.one_of(st.none(), st.integers(1, n_studios + 1))), D0, 0, Decimal("1.00"), 0)
        for c in range(1, draw(st.integers(1, 5)) + 1)
    ]
    lessons = [
        (l, draw(st.integers(1, len(courses) + 1)), 1, "Теория", "1 hours", dt.datetime(2023, 1, 1), 1, Decimal("1.00"))
        for l in range(1, draw(st.integers(1, 8)) + 1)
    ]
    needs = [
        (i, t, f"e{t}", draw(st.integers(0, 12)), draw(st.integers(1, len(lessons))), Decimal("5.00"), Decimal("1.00"), "1 days")
        for i, t in enumerate(draw(st.sets(st.integers(1, 4), max_size=4)), 1)
    ]
    moves = []
    mid = 0
    for _ in range(draw(st.integers(0, 8))):
        mid += 1
        moves.append((mid, "stock", draw(st.integers(1, 4)), draw(st.integers(1, n_studios)), None, draw(st.integers(-1, 10)), None, None))
    for _ in range(draw(st.integers(1, 12))):
        mid += draw(st.integers(1, 3))
        moves.append((mid, "order", draw(st.integers(1, 5)), draw(st.integers(1, n_studios + 1)),
                      draw(st.integers(1, len(lessons) + 1)), draw(st.integers(-1, 10)), "1 days", dt.datetime(2023, 1, 2)))
    studios = [(p, 0.0, 0.0, 10, Decimal("1.00"), D0, FREE) for p in range(1, n_studios + 1)]
    return {"studios": studios, "courses": courses, "lessons": lessons, "equipment_needs": needs, "equipment_moves": moves}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(fulfil_school())
def test_fulfilment_equals_serial_walk(spark, rows):
    folder = write_school(rows)
    outcomes, after, _ = stock.fulfil_orders(load_dataset(spark, folder))
    got = {(r.equipment_type, r.class_id): (r.outcome, r.stock_before, r.stock_after, r.consumed) for r in outcomes.collect()}
    assert (got, sorted(r.amount_of_equipment for r in after.collect())) == fulfil_serial(folder)


@st.composite
def placement_school(draw):
    n = draw(st.integers(1, 6))
    studios = [
        (p, 0.0, 0.0, draw(st.integers(0, 10)), Decimal(draw(st.integers(1, 50))), D0 + dt.timedelta(days=draw(st.integers(0, 60))),
         draw(st.sampled_from([RENTED, FREE, None])))
        for p in range(1, n + 1)
    ]
    courses = [
        (c, 1, draw(st.one_of(st.none(), st.none(), st.integers(1, n))), D0 + dt.timedelta(days=draw(st.integers(0, 60))), 0,
         Decimal("1.00"), draw(st.integers(0, 10)))
        for c in range(1, draw(st.integers(1, 8)) + 1)
    ]
    needs = [(t, t, f"e{t}", 1, 1, Decimal(draw(st.integers(1, 60))), Decimal("0.00"), "1 days") for t in range(1, 4)]
    moves = [
        (m, "stock", draw(st.integers(1, 4)), draw(st.integers(1, n)), None, 1, None, None)
        for m in range(1, draw(st.integers(0, 10)) + 1)
    ]
    return {"studios": studios, "courses": courses, "equipment_needs": needs, "equipment_moves": moves}


_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12
)


@st.composite
def staffing_school(draw):
    n_types = draw(st.integers(1, 5))
    inst = []
    for p in range(1, draw(st.integers(1, 8)) + 1):
        skills = draw(st.one_of(st.none(), st.lists(st.integers(1, n_types), max_size=4)))
        assigned = draw(st.lists(st.integers(1, n_types), max_size=3))
        inst.append((p, "1", str(p), "С", "И", "О", "Теория", skills, assigned))
    return {"instructors": inst}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(fulfil_school(), st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(-1, 9)), max_size=8))
def test_receipt_merge_conserves_totals(spark, rows, receipts):
    from collections import Counter

    base = max([m[0] for m in rows["equipment_moves"]], default=0)
    extra = [(base + i, "receipt", t, p, None, a, None, dt.datetime(2023, 1, 3)) for i, (t, p, a) in enumerate(receipts, 1)]
    # the first receipt is replayed once; replays must not count
    rows = dict(rows, equipment_moves=rows["equipment_moves"] + extra + extra[:1])
    folder = write_school(rows)
    merged = stock.merge_stock_receipts(load_dataset(spark, folder, ["equipment_moves"])).collect()
    first = {}
    for m in rows["equipment_moves"]:
        if m[1] == "stock":
            first.setdefault((m[2], m[3]), []).append(m[5])
    got = Counter()
    for r in merged:
        got[(r.equipment_type, r.place_id)] += r.amount_of_equipment
    want = Counter()
    for key, amounts in first.items():
        want[key] += sum(amounts) + len(amounts) * sum(a for t, p, a in receipts if (t, p) == key)
    for t, p, a in receipts:
        if (t, p) not in first:
            want[(t, p)] += a
    assert dict(got) == dict(want)
