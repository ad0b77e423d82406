"""Jobs on the hand-made school, against hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kitchen_ledger.plans import changes, reports, stock
from kitchen_ledger.schema import MEDICINE_SCHEMAS
from tests.golden import dataset, golden_rows, order


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_equipment_shortfall(spark):
    assert _set(reports.equipment_shortfall(dataset(spark)), "equipment_type", "purchased_equipment") == [(1, 5), (2, 0)]


def test_course_profit(spark):
    got = {r.course_id: r.profit for r in reports.course_profit(dataset(spark)).collect()}
    assert got == {1: Decimal("-4355"), 2: Decimal("0"), None: Decimal("0")}


def test_instructor_schedule(spark):
    rows = reports.instructor_schedule(dataset(spark)).collect()
    assert len(rows) == 4
    assert {(r.surname, r.course_name) for r in rows} == {("Иванова", "Baking")}


def test_class_order_summary(spark):
    got = _set(reports.class_order_summary(dataset(spark)), "class_id", "number_of_different_types", "total_cost")
    assert got == [(1, 3, Decimal("500")), (2, 0, Decimal("0"))]


def test_top_certified(spark):
    got = _set(reports.top_certified_learners(dataset(spark)), "client_id", "finished_course_amount")
    assert got == [(1, 2), (3, 2)]


def _with(rows, table, extra):
    rows = dict(rows)
    rows[table] = rows[table] + extra
    return rows


def _fulfil(spark, rows):
    outcomes, new_stock, pending = stock.fulfil_orders(dataset(spark, rows))
    return (
        {(r.equipment_type, r.class_id): (r.outcome, r.stock_before, r.stock_after) for r in outcomes.collect()},
        {r.available_equipment_id: r.amount_of_equipment for r in new_stock.collect()},
        {r.move_id for r in pending.collect()},
    )


def test_fulfil_capped_surplus_no_need(spark):
    out, st, pending = _fulfil(spark, golden_rows())
    assert out[(1, 1)] == ("capped", 4, 10) and st[1] == 10
    assert out[(2, 1)] == ("surplus", 5, 3) and st[2] == 3
    assert out[(4, 1)] == ("no_need", 2, 3) and st[6] == 3
    assert pending == set()


def test_fulfil_fits(spark):
    rows = golden_rows()
    rows["equipment_moves"] = [m if m[0] != 101 else order(101, "order", 1, 1, 1, 5) for m in rows["equipment_moves"]]
    out, st, _ = _fulfil(spark, rows)
    assert out[(1, 1)] == ("fits", 4, 9) and st[1] == 9


def test_fulfil_no_orders_no_studio_no_stock(spark):
    rows = _with(
        golden_rows(),
        "equipment_moves",
        [
            order(104, "order", 1, 2, 2, 3),  # type 1 for lesson 2, but at studio 2
            order(105, "order", 1, 1, 3, 3),  # lesson 3's course has no studio
            order(106, "order", 3, 1, 2, 2),  # type 3 has no stock at studio 1
        ],
    )
    out, st, pending = _fulfil(spark, rows)
    assert out[(1, 2)] == ("no_orders", 10, None)
    assert out[(1, 3)] == ("no_studio", None, None)
    assert out[(3, 2)] == ("no_stock", None, None)
    assert pending == {104, 105}
    assert 106 not in st


def test_merge_receipts(spark):
    rows = _with(
        golden_rows(),
        "equipment_moves",
        [order(7, "receipt", 1, 1, None, 3), order(8, "receipt", 3, 2, None, 2), order(9, "receipt", 3, 2, None, 5)],
    )
    got = {r.available_equipment_id: r.amount_of_equipment for r in stock.merge_stock_receipts(dataset(spark, rows)).collect()}
    assert got[1] == 7 and got[9] == 7 and 7 not in got and 8 not in got


def test_append_studio_gets_next_id_and_free_status(spark):
    ds = dataset(spark)
    rows = spark.createDataFrame([(0.0, 0.0, 5, Decimal("9.00"), dt.date(2023, 1, 1), 1)],
                                 "latitude double, longitude double, capacity int, rent_price decimal(12,2), rental_end_date date, n long")
    appended, after = changes.append_rows(ds, "studios", rows, ["n"])
    assert _set(appended, "place_id", "status") == [(6, "Свободна")]
    assert after.count() == 6


def test_delete_rules(spark):
    ds = dataset(spark)
    def req(*ids):
        return spark.createDataFrame([(i,) for i in ids], "place_id long")

    refs = {"courses": ds["courses"].select("place_id"), "equipment_moves": ds["equipment_moves"].select("place_id")}
    out, after = changes.delete_with_restrict(ds["studios"], "place_id", req(1), refs)
    assert _set(out, "place_id", "outcome") == [(1, "blocked")] and after.count() == 5
    out, after = changes.delete_with_restrict(ds["studios"], "place_id", req(4), refs)
    assert _set(out, "place_id", "outcome") == [(4, "deleted")] and after.count() == 4
    out, _, _ = changes.delete_instructors(ds, spark.createDataFrame([(3,)], "personnel_id long"))
    assert [tuple(r.blockers) for r in out.collect()] == [("skills",)]


def test_rekey_course_one(spark):
    mapping = spark.createDataFrame([(1, 10)], "old long, new long")
    counts, tables = changes.rekey_courses(dataset(spark), mapping)
    got = {r.table_name: r.rows_changed for r in counts.collect()}
    assert got == {"courses": 1, "lessons": 2, "enrolments": 4, "certificates": 4}
    assert sorted(r.course_id for r in tables["lessons"].collect()) == [3, 10, 10]


def test_generic_delete_rules(spark):
    ds = dataset(spark)

    def req(name, *ids):
        return spark.createDataFrame([(i,) for i in ids], f"{name} long")

    out, after = changes.delete_rows(ds, "studios", req("place_id", 1))
    assert _set(out, "place_id", "outcome") == [(1, "blocked")] and after["studios"].count() == 5
    out, after = changes.delete_rows(ds, "studios", req("place_id", 4, 5))
    assert _set(out, "place_id", "outcome") == [(4, "rejected"), (5, "blocked")]
    out, after = changes.delete_rows(ds, "studios", req("place_id", 4))
    assert _set(out, "place_id", "outcome") == [(4, "deleted")] and after["studios"].count() == 4
    out, _ = changes.delete_rows(ds, "instructors", req("personnel_id", 1))
    assert [(tuple(r.blockers), r.outcome) for r in out.collect()] == [(("lessons", "skills"), "blocked")]
    # skills alone block too; without them the instructor goes and the timetable entries stay
    out, after = changes.delete_rows(ds, "instructors", req("personnel_id", 3))
    assert [(tuple(r.blockers), r.outcome) for r in out.collect()] == [(("skills",), "blocked")] and after["instructors"].count() == 3
    unskilled = ds["instructors"].withColumn("skill_type_ids", F.array().cast("array<long>")).withColumn("assigned_type_ids", F.array(F.lit(2).cast("long")))
    out, after = changes.delete_rows(dict(ds, instructors=unskilled), "instructors", req("personnel_id", 3))
    assert _set(out, "personnel_id", "outcome") == [(3, "deleted")] and after["instructors"].count() == 2
    assert [r.type_id for r in after["unassigned_types"].collect()] == [2]


def test_deleting_a_course_type_empties_its_timetable_slots(spark):
    rows = golden_rows()
    rows["courses"] = [c for c in rows["courses"] if c[1] != 2]
    rows["lessons"] = [l for l in rows["lessons"] if l[1] != 3]
    rows["instructors"] = [r[:7] + ([1],) + r[8:] for r in rows["instructors"]]
    ds = dataset(spark, rows)
    req = spark.createDataFrame([(2,)], "type_id long")
    out, after = changes.delete_rows(ds, "course_types", req)
    assert _set(out, "type_id", "outcome") == [(2, "deleted")]
    assert {r.personnel_id: r.assigned_type_ids for r in after["instructors"].collect()} == {1: [1], 2: [None], 3: []}


def test_russian_course_names_sort_by_the_alphabet(spark):
    ds = dataset(spark)
    # made-up names; in binary order ё comes after all other letters
    named = F.when(F.col("type_id") == 1, "Ёлочные пряники").otherwise("Жаркое")
    ds["course_types"] = ds["course_types"].withColumn("course_name", named)
    order = lambda *how: list(dict.fromkeys(r.course_name[0] for r in reports.instructor_schedule(ds, *how).collect()))
    ds["instructors"] = ds["instructors"].withColumn("assigned_type_ids", F.array(F.lit(2), F.lit(1)).cast("array<long>"))
    lower = dict(ds, course_types=ds["course_types"].withColumn("course_name", F.lower("course_name")))
    assert order("ru") == ["Ё", "Ж"]
    ds = lower
    assert order() == ["ж", "ё"] and order("ru") == ["ё", "ж"]


def test_generic_rekey_of_course_types_reaches_lists(spark):
    ds = dataset(spark)
    mapping = spark.createDataFrame([(1, 100), (9, 900)], "old long, new long")
    counts, after = changes.rekey(ds, "course_types", mapping)
    got = {(r.table_name, r.column_name): r.rows_changed for r in counts.collect()}
    assert got == {
        ("course_types", "type_id"): 1,
        ("courses", "type_id"): 1,
        ("instructors", "skill_type_ids"): 3,
        ("instructors", "assigned_type_ids"): 1,
    }
    inst = {r.personnel_id: (r.skill_type_ids, r.assigned_type_ids) for r in after["instructors"].collect()}
    assert inst == {1: ([100], [100]), 2: ([100, 2], [2]), 3: ([100, 2, 3], [])}


def test_generic_rekey_of_courses_matches_the_course_job(spark):
    ds = dataset(spark)
    mapping = spark.createDataFrame([(1, 10)], "old long, new long")
    counts, _ = changes.rekey(ds, "courses", mapping)
    got = {r.table_name: r.rows_changed for r in counts.collect()}
    assert got == {"courses": 1, "lessons": 2, "enrolments": 4, "certificates": 4}


def _with_medicine(spark):
    rows = {
        "medicines": [(1, "a"), (2, "b")], "medicine_kits": [(1,), (2,)], "kit_items": [(1, 1), (1, 2), (2, 1), (7, 1)],
        "learner_intolerances": [(1, 2)], "instructor_intolerances": [(3, 1)],
    }
    return dataset(spark) | {name: spark.createDataFrame(r, MEDICINE_SCHEMAS[name]) for name, r in rows.items()}


def test_rekeying_a_course_reaches_its_kit_items(spark):
    # 7 is no kit, so its item stays
    mapping = spark.createDataFrame([(1, 10), (7, 70)], "old long, new long")
    counts, after = changes.rekey(_with_medicine(spark), "courses", mapping)
    got = {r.table_name: r.rows_changed for r in counts.collect()}
    assert got == {"courses": 1, "lessons": 2, "enrolments": 4, "certificates": 4, "medicine_kits": 1, "kit_items": 2}
    assert _set(after["kit_items"], "course_id", "medicine_id") == [(2, 1), (7, 1), (10, 1), (10, 2)]
    assert _set(after["medicine_kits"], "course_id") == [(2,), (10,)]


def test_deletes_look_at_kits_and_intolerances(spark):
    ds = _with_medicine(spark)
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    blocked = lambda name, key, value: changes.delete_rows(ds, name, table([(value,)], f"{key} long"))[0].first().blockers
    assert blocked("medicines", "medicine_id", 2) == ["kit_items", "learner_intolerances"]
    assert blocked("medicine_kits", "course_id", 1) == ["kit_items"]
    assert blocked("instructors", "personnel_id", 3) == ["instructor_intolerances", "skills"]
    out, after = changes.delete_rows(ds, "kit_items", table([(1, 2), (1, 3)], "course_id long, medicine_id long"))
    assert {r.outcome for r in out.collect()} == {"deleted"}
    assert _set(after["kit_items"], "course_id", "medicine_id") == [(1, 1), (2, 1), (7, 1)]
