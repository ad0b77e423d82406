"""The nightly refresh: validate, apply feeds, fulfil, place, report.

Steps, each a plan over the output of the one before:

1. quarantine rows that break a rule, repeat a primary key or reference a
   missing parent, then those that reference a quarantined row, and continue
   with the clean rows;
2. apply the payment log: the current payment table and refreshed member
   counts;
3. merge equipment receipts into stock, then fulfil pending orders against
   the merged stock;
4. place every unplaced course in a studio;
5. compute the standing reports on the result.

Between steps the working tables are written out and read back through
``stage``, which cuts the lineage: each step then plans over stored tables
instead of the whole history of the night.  Everything is published
together by the caller, so a failed night leaves the previous publication
in place.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.plans import allocation, payments, quality, reports, stock
from kitchen_ledger.schema import FOREIGN_KEYS

Dataset = dict[str, DataFrame]
Stage = Callable[[str, Dataset], Dataset]

#: Tables that others refer to.
PARENTS = {parent for _, _, parent, _ in FOREIGN_KEYS}


def moves_with_stock(moves: DataFrame, new_stock: DataFrame) -> DataFrame:
    """The ledger with its stock rows replaced and receipts consumed."""
    others = moves.where(~F.col("move_kind").isin("stock", "receipt"))
    stock_rows = new_stock.select(
        F.col("available_equipment_id").alias("move_id"),
        F.lit("stock").alias("move_kind"),
        "equipment_type",
        "place_id",
        F.lit(None).cast("bigint").alias("class_id"),
        F.col("amount_of_equipment").cast("int").alias("amount_of_equipment"),
        F.lit(None).cast("string").alias("lead_time"),
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
    )
    return others.unionByName(stock_rows)


def _without_rows(ds: Dataset, reasons: DataFrame, step: str, stage: Stage) -> tuple[Dataset, set[str]]:
    """``ds`` without the rows that have ``reasons``, and the tables that had any; only these are written anew."""
    clean = quality.split_clean(ds, reasons)
    changed = {table: df for table, df in clean.items() if df is not ds[table]}
    return clean | stage(step, changed), set(changed)


def nightly_refresh(spark: SparkSession, ds: Dataset, stage: Stage) -> dict[str, DataFrame]:
    """All tables and reports of one night, ready to publish together."""
    reasons = stage("quarantine", {"quarantine": quality.bad_row_reasons(ds)})["quarantine"]
    clean, changed = _without_rows(ds, reasons, "clean", stage)
    # a quarantined parent leaves new orphans behind, which have to go too
    for step in count(1):
        if not PARENTS & changed:
            break
        orphans = stage(f"orphans_{step}", {"quarantine": quality.orphan_row_reasons(clean, changed)})["quarantine"]
        if orphans.isEmpty():
            break
        reasons = reasons.unionByName(orphans)
        clean, changed = _without_rows(clean, orphans, f"clean_{step}", stage)

    current = payments.current_payments(clean)
    member_outcomes, courses = payments.refresh_member_counts(clean)
    fed = stage(
        "payments",
        {"payments": current, "member_count_outcomes": member_outcomes, "courses": courses},
    )
    ds1 = dict(clean, courses=fed["courses"])

    merged = stock.merge_stock_receipts(ds1)
    merged_moves = stage(
        "receipts", {"equipment_moves": moves_with_stock(ds1["equipment_moves"], merged)}
    )
    ds2 = dict(ds1, **merged_moves)
    fulfil_outcomes, fulfilled_stock, pending = stock.fulfil_orders(ds2)
    moves = moves_with_stock(
        ds2["equipment_moves"].where(F.col("move_kind") != "order").unionByName(pending),
        fulfilled_stock,
    )
    fulfilled = stage(
        "fulfilment", {"equipment_moves": moves, "fulfilment_outcomes": fulfil_outcomes}
    )
    ds3 = dict(ds2, equipment_moves=fulfilled["equipment_moves"])

    placements, placed_courses, placed_studios = allocation.assign_studios(spark, ds3)
    placed = stage(
        "placement",
        {"placements": placements, "courses": placed_courses, "studios": placed_studios},
    )
    final = dict(ds3, courses=placed["courses"], studios=placed["studios"])

    return {
        **final,
        "quarantine": reasons,
        "payments": fed["payments"],
        "member_count_outcomes": fed["member_count_outcomes"],
        "fulfilment_outcomes": fulfilled["fulfilment_outcomes"],
        "placements": placed["placements"],
        "course_profit": reports.course_profit(final),
        "equipment_shortfall": reports.equipment_shortfall(final),
        "class_order_summary": reports.class_order_summary(final),
        "top_certified_learners": reports.top_certified_learners(final),
        "instructor_schedule": reports.instructor_schedule(final),
    }
