"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the tables it needs from ``folder`` (one Parquet
file or folder per table, see :mod:`kitchen_ledger.sources.tables`), runs one
plan and returns its result as a DataFrame.  Jobs that publish tables write
them under a fresh folder below ``spark.checkpoint.dir`` and return their
outcome rows.  Streaming jobs keep one folder per input there and resume from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.plans import (
    allocation,
    analytics,
    archive,
    changes,
    loading,
    medicine,
    models,
    payments,
    purchases,
    quality,
    refresh,
    reports,
    stock,
)
from kitchen_ledger.session import checkpointed, new_run_folder, stream_folder
from kitchen_ledger.sources import csv_io
from kitchen_ledger.sources.publish import publish_tables, read_published
from kitchen_ledger.sources.tables import load_dataset, table_path
from kitchen_ledger.streaming import counts as stream_counts
from kitchen_ledger.streaming import payments as stream_payments
from kitchen_ledger.streaming import stock as stream_stock


def equipment_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.equipment_shortfall(load_dataset(spark, folder))


def course_profit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.course_profit(load_dataset(spark, folder))


def instructor_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return reports.instructor_schedule(load_dataset(spark, folder))


def class_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.class_order_summary(load_dataset(spark, folder))


def top_certified_learners(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_certified_learners(load_dataset(spark, folder))


# Payment log -----------------------------------------------------------------


def dedupe_payment_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the log to one row per event and publish it as a table."""
    ds = load_dataset(spark, folder, ["payment_log"])
    out = publish_tables(spark, "dedupe_payment_log", {"payment_log": payments.distinct_events(ds["payment_log"])})
    return read_published(spark, out, "payment_log")


def current_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log to an empty payment table and publish the result.

    The result depends only on the log, so a rerun on the same log
    publishes the same rows.
    """
    ds = load_dataset(spark, folder, ["payment_log"])
    out = publish_tables(spark, "current_payments", {"payments": payments.current_payments(ds)})
    return read_published(spark, out, "payments")


def refresh_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recount paid members of touched courses; publish the new courses table."""
    ds = load_dataset(spark, folder, ["payment_log", "enrolments", "courses", "studios"])
    outcomes, courses = payments.refresh_member_counts(ds)
    out = publish_tables(spark, "refresh_member_counts", {"courses": courses, "outcomes": outcomes})
    return read_published(spark, out, "outcomes")


def unpaid_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return payments.unpaid_registrations(load_dataset(spark, folder, ["enrolments", "payment_log"]))


def learner_spend(spark: SparkSession, folder: str) -> DataFrame:
    return payments.learner_spend(
        load_dataset(spark, folder, ["enrolments", "payment_log", "courses"])
    )


def payment_log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_log_anomalies(load_dataset(spark, folder, ["payment_log"]))


# Validation ------------------------------------------------------------------


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violations(load_dataset(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(load_dataset(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_rows(load_dataset(spark, folder))


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the checkpoint folder.

    The bad-row reasons feed one anti-join per table; storing them keeps
    every table's split from recomputing all the checks.
    """
    return checkpointed(df)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish clean rows of every table and a quarantine table of the rest."""
    ds = load_dataset(spark, folder)
    reasons = _checkpointed(spark, quality.bad_row_reasons(ds))
    tables = dict(quality.split_clean(ds, reasons))
    tables["quarantine"] = reasons
    out = publish_tables(spark, "quarantine_bad_rows", tables)
    return read_published(spark, out, "quarantine")


def reload_school_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all tables; publish them together only when no row is bad.

    The counts are one small result per table; the decision to publish is
    taken on them, and nothing is written when any table has a bad row.
    """
    ds = load_dataset(spark, folder)
    reasons = _checkpointed(spark, quality.bad_row_reasons(ds))
    counts = quality.rejected_counts(ds, reasons).collect()
    ok = all(r.rows_rejected == 0 for r in counts)
    if ok:
        publish_tables(spark, "reload_school_dataset", ds)
    rows = [(r.table_name, r.rows_read, r.rows_rejected, ok) for r in counts]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_rejected bigint, published boolean"
    )


def load_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load every row that keeps all rules, keys and references; publish the others with their reasons.

    Rows turned away stand under ``rejected/`` in the same publication.
    """
    loaded, away, counts = loading.split_valid(load_dataset(spark, folder))
    tables = loaded | {f"rejected/{table}": df for table, df in away.items()} | {"load_counts": counts}
    return read_published(spark, publish_tables(spark, "load_valid_rows", tables), "load_counts")


# Stock -----------------------------------------------------------------------


def merge_stock_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all receipts into opening stock and publish the stock table."""
    ds = load_dataset(spark, folder, ["equipment_moves"])
    out = publish_tables(spark, "merge_stock_receipts", {"stock": stock.merge_stock_receipts(ds)})
    return read_published(spark, out, "stock")


def fulfil_equipment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfil pending orders; publish new stock and remaining orders together."""
    ds = load_dataset(spark, folder, ["equipment_moves", "equipment_needs", "lessons", "courses", "studios"])
    outcomes, new_stock, pending = stock.fulfil_orders(ds)
    out = publish_tables(
        spark,
        "fulfil_equipment_orders",
        {"outcomes": outcomes, "stock": new_stock, "pending_orders": pending},
    )
    return read_published(spark, out, "outcomes")


def buy_equipment(spark: SparkSession, folder: str, chosen: DataFrame | None = None) -> DataFrame:
    """Buy ordered equipment for ``chosen(equipment_type, class_id)``, by default for every requirement.

    Publishes new stock and the orders that stay pending together.
    """
    ds = load_dataset(spark, folder, ["equipment_moves", "equipment_needs", "lessons", "courses"])
    outcomes, new_stock, pending = purchases.buy_equipment(ds, purchases.requirement_requests(ds, chosen))
    out = publish_tables(spark, "buy_equipment", {"outcomes": outcomes, "stock": new_stock, "pending_orders": pending})
    return read_published(spark, out, "outcomes")


def buy_equipment_for_lessons(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase for each lesson requirement."""
    return buy_equipment(spark, folder).select(
        "equipment_id", "outcome", "stock_before", "stock_after", "bought", "orders_removed"
    )


# Allocation ------------------------------------------------------------------

_ALLOCATION_TABLES = ["courses", "studios", "equipment_moves", "equipment_needs"]


def eligible_studios(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.eligible_studios(load_dataset(spark, folder, _ALLOCATION_TABLES))


def score_studios(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.score_studios(load_dataset(spark, folder, _ALLOCATION_TABLES))


def assign_studio_single(spark: SparkSession, folder: str) -> DataFrame:
    """Place one course; publish courses and studios with the booking."""
    outcome, courses, studios = allocation.assign_studio_single(
        load_dataset(spark, folder, _ALLOCATION_TABLES)
    )
    out = publish_tables(
        spark, "assign_studio_single", {"outcome": outcome, "courses": courses, "studios": studios}
    )
    return read_published(spark, out, "outcome")


def assign_studios(spark: SparkSession, folder: str) -> DataFrame:
    """Place every unplaced course; publish courses and studios together."""
    outcome, courses, studios = allocation.assign_studios(
        spark, load_dataset(spark, folder, _ALLOCATION_TABLES)
    )
    out = publish_tables(
        spark, "assign_studios", {"outcome": outcome, "courses": courses, "studios": studios}
    )
    return read_published(spark, out, "outcome")


def staffing_load(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.staffing_load(load_dataset(spark, folder, ["instructors"]))


def distribute_instructors(spark: SparkSession, folder: str) -> DataFrame:
    """New assignments; publish instructors with timetable and skills updated."""
    new_pairs, instructors = allocation.distribute_instructors(
        load_dataset(spark, folder, ["instructors"])
    )
    out = publish_tables(
        spark, "distribute_instructors", {"new_pairs": new_pairs, "instructors": instructors}
    )
    return read_published(spark, out, "new_pairs")


# Analytics ------------------------------------------------------------------


def duration_values(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duration_values(load_dataset(spark, folder, ["course_types", "lessons", "ingredient_orders", "equipment_needs", "equipment_moves"]))


def salary_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.salary_rates(load_dataset(spark, folder, ["lessons"]))


def instructor_payroll_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.instructor_payroll_monthly(load_dataset(spark, folder, ["lessons"]))


def skill_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.skill_coverage_gaps(load_dataset(spark, folder, ["course_types", "courses", "instructors"]))


def lessons_outside_skills(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lessons_outside_skills(load_dataset(spark, folder, ["lessons", "courses", "instructors"]))


def studio_lease_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.studio_lease_expiry(load_dataset(spark, folder, ["courses", "studios"]))


def stock_value_by_studio(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stock_value_by_studio(load_dataset(spark, folder, ["equipment_moves", "equipment_needs"]))


def equipment_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.equipment_order_backlog(load_dataset(spark, folder, ["equipment_moves", "equipment_needs"]))


def studio_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.studio_utilisation(load_dataset(spark, folder, ["studios", "courses"]))


def course_type_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.course_type_popularity(load_dataset(spark, folder, ["course_types", "courses", "enrolments"]))


def monthly_enrolment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_enrolment_rollup(load_dataset(spark, folder, ["enrolments", "courses"]))


def namesake_learners(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.namesake_learners(load_dataset(spark, folder, ["learners", "instructors"]))


def certificates_without_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.certificates_without_enrolment(load_dataset(spark, folder, ["certificates", "enrolments"]))


def course_type_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.course_type_affinity(load_dataset(spark, folder, ["enrolments", "courses"]))


def learner_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.learner_identity_clusters(load_dataset(spark, folder, ["learners"]))


def ingredient_spend_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ingredient_spend_by_product(load_dataset(spark, folder, ["ingredient_orders"]))


def top_products_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_per_class(load_dataset(spark, folder, ["ingredient_orders"]))


def course_lesson_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.course_lesson_gaps(load_dataset(spark, folder, ["lessons"]))


def instructor_double_booking(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.instructor_double_booking(load_dataset(spark, folder, ["lessons"]))


def approx_distinct_learners_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_learners_by_type(load_dataset(spark, folder, ["enrolments", "courses"]))


def approx_lesson_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_lesson_duration_quantiles(load_dataset(spark, folder, ["lessons"]))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heavy_hitter_products(load_dataset(spark, folder, ["ingredient_orders"]))


def archive_finished_courses(
    spark: SparkSession, folder: str, before: dt.date = dt.date(2024, 1, 1), earlier: str | None = None
) -> DataFrame:
    """Move courses that finished before a date to an archive; rows per table that stayed, moved and were copied.

    Publishes the live tables and, in the subfolder ``archive``, the archive together.  The new archive
    takes in that in the folder ``earlier``.
    """
    ds = load_dataset(spark, folder)
    old = load_dataset(spark, earlier) if earlier else None
    live, moved, copied = archive.split_archive(ds, before, old)
    added = moved | copied
    whole = {name: old[name].unionByName(df) if old else df for name, df in added.items()}
    out = publish_tables(spark, "archive_finished_courses", live | {f"archive/{name}": df for name, df in whole.items()})
    rows = []
    for name in live:
        n = read_published(spark, out, f"archive/{name}").count() - (old[name].count() if old else 0)
        rows.append((name, read_published(spark, out, name).count(), n if name in moved else 0, n if name in copied else 0))
    return spark.createDataFrame(rows, "table_name string, live_rows bigint, moved_rows bigint, copied_rows bigint")


def course_medicine_conflicts(
    spark: SparkSession, folder: str, kits: DataFrame, learner_intolerances: DataFrame, instructor_intolerances: DataFrame
) -> DataFrame:
    """Medicines in first-aid kits that people on the course can't tolerate."""
    ds = load_dataset(spark, folder, ["courses", "enrolments", "learners", "lessons", "instructors"])
    return medicine.course_medicine_conflicts(ds, kits, learner_intolerances, instructor_intolerances)


# Changes ---------------------------------------------------------------------


def append_studios(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Append studio ``rows`` (no ``place_id``; ``source_place_id`` orders them).

    Publishes the studios table with the appended rows and returns the
    appended rows.
    """
    ds = load_dataset(spark, folder, ["studios"])
    appended, after = changes.append_rows(ds, "studios", rows, ["source_place_id"])
    out = publish_tables(
        spark,
        "append_studios",
        {
            "appended": appended.select(
                "place_id", "source_place_id", "capacity", "rent_price", "rental_end_date", "status"
            ),
            "studios": after,
        },
    )
    return read_published(spark, out, "appended")


def delete_studios(spark: SparkSession, folder: str, requested: DataFrame) -> DataFrame:
    """Delete the ``requested`` studios as one request, unless any is referenced."""
    ds = load_dataset(spark, folder, ["studios", "courses", "equipment_moves"])
    outcomes, after = changes.delete_with_restrict(
        ds["studios"],
        "place_id",
        requested,
        {
            "courses": ds["courses"].select("place_id"),
            "equipment_moves": ds["equipment_moves"].select("place_id"),
        },
    )
    out = publish_tables(spark, "delete_studios", {"outcomes": outcomes, "studios": after})
    return read_published(spark, out, "outcomes")


def delete_instructors(spark: SparkSession, folder: str, requested: DataFrame) -> DataFrame:
    """Delete the ``requested`` instructors, each on its own."""
    ds = load_dataset(spark, folder, ["instructors", "lessons"])
    outcomes, after, orphaned = changes.delete_instructors(ds, requested)
    out = publish_tables(
        spark,
        "delete_instructors",
        {"outcomes": outcomes, "instructors": after, "orphaned_timetable": orphaned},
    )
    return read_published(spark, out, "outcomes")


def rekey_courses(spark: SparkSession, folder: str, mapping: DataFrame) -> DataFrame:
    """Re-key courses by ``mapping(old, new)``; publish the four tables together."""
    ds = load_dataset(spark, folder, ["courses", "lessons", "enrolments", "certificates"])
    counts, tables = changes.rekey_courses(ds, mapping)
    out = publish_tables(spark, "rekey_courses", {"counts": counts, **tables})
    return read_published(spark, out, "counts")


def incremental_course_profit(
    spark: SparkSession, folder: str, stored: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Upsert recomputed profits of courses touched by ``new_orders``.

    ``folder`` holds the tables with the new orders included.  The updated
    profit table is published and returned.
    """
    ds = load_dataset(spark, folder)
    table = reports.incremental_course_profit(ds, stored, new_orders)
    out = publish_tables(spark, "incremental_course_profit", {"course_profit": table})
    return read_published(spark, out, "course_profit")


# Delimited files -------------------------------------------------------------


def export_school_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every table as a CSV folder under a fresh run folder; counts the rows in the files."""
    ds = load_dataset(spark, folder)
    out = new_run_folder(spark, "export_school_csv")
    rows = []
    for name, df in ds.items():
        csv_io.export_csv(df, f"{out}/{name}", name)
        rows.append((name, csv_io.raw_fields(spark, f"{out}/{name}", name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def _row_count(frame: DataFrame):
    """The row count of ``frame`` as a scalar-subquery column."""
    return frame.select(F.count(F.lit(1))).scalar()


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export every table, load it back by position and compare.

    Untypable rows are kept in a ``rejects`` folder beside the export.
    """
    ds = load_dataset(spark, folder)
    out = new_run_folder(spark, "csv_round_trip")
    frames = []
    for name, df in ds.items():
        csv_io.export_csv(df, f"{out}/{name}", name)
        back, rejects = csv_io.ingest_csv(spark, f"{out}/{name}", name)
        rejects.write.parquet(f"{out}/rejects/{name}")
        diff = csv_io.multiset_difference(df, back)
        frames.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                _row_count(df).alias("rows_in"),
                _row_count(back).alias("rows_back"),
                _row_count(spark.read.parquet(f"{out}/rejects/{name}")).alias("rows_rejected"),
                _row_count(diff).alias("mismatched"),
            )
        )
    return csv_io.union_all(frames)


# Models ----------------------------------------------------------------------


def predict_course_fill(spark: SparkSession, folder: str) -> DataFrame:
    return models.predict_course_fill(load_dataset(spark, folder, ["courses", "studios"]))


def certificate_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.certificate_completion_model(
        load_dataset(spark, folder, ["enrolments", "certificates", "courses"])
    )


# Streams -----------------------------------------------------------------------


def stream_current_payments(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "payment_log")
    work = stream_folder(spark, "stream_current_payments", source)
    return stream_payments.stream_current_payments(spark, source, work)


def stream_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "payment_log")
    work = stream_folder(spark, "stream_member_counts", source)
    ds = load_dataset(spark, folder, ["enrolments", "courses", "studios"])
    return stream_payments.stream_member_counts(spark, source, ds, work)


def stream_payment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "payment_log")
    work = stream_folder(spark, "stream_payment_anomalies", source)
    return stream_payments.stream_payment_anomalies(spark, source, work)


def stream_daily_payments(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "payment_log")
    work = stream_folder(spark, "stream_daily_payments", source)
    return stream_payments.stream_daily_payments(spark, source, work)


def stream_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "equipment_moves")
    work = stream_folder(spark, "stream_stock_levels", source)
    moves = load_dataset(spark, folder, ["equipment_moves"])["equipment_moves"]
    return stream_stock.stream_stock_levels(spark, source, moves, work)


def stream_enrolment_counts(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "enrolments")
    work = stream_folder(spark, "stream_enrolment_counts", source)
    return stream_counts.stream_enrolment_counts(spark, source, work)


def stream_ingredient_spend_hourly(spark: SparkSession, folder: str) -> DataFrame:
    source = table_path(folder, "ingredient_orders")
    work = stream_folder(spark, "stream_ingredient_spend_hourly", source)
    return stream_counts.stream_ingredient_spend_hourly(spark, source, work)


# Nightly ---------------------------------------------------------------------


def nightly_school_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly refresh, publish every output together, and list them.

    Returns ``(table_name, rows)`` for each published table.
    """
    staging = new_run_folder(spark, "nightly_school_refresh_staging")

    def stage(step: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        for name, df in tables.items():
            df.write.parquet(f"{staging}/{step}/{name}")
        return {name: spark.read.parquet(f"{staging}/{step}/{name}") for name in tables}

    outputs = refresh.nightly_refresh(spark, load_dataset(spark, folder), stage)
    out = publish_tables(spark, "nightly_school_refresh", outputs)
    counts = [
        read_published(spark, out, name).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for name in outputs
    ]
    return csv_io.union_all(counts)


def member_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    return payments.member_count_drift(
        load_dataset(spark, folder, ["payment_log", "enrolments", "courses", "studios"])
    )


def studio_lesson_clashes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.studio_lesson_clashes(load_dataset(spark, folder, ["lessons", "courses", "studios"]))


# Requests on stored tables -----------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column; publish the place of each missing required value."""
    ds = load_dataset(spark, folder)
    out = publish_tables(
        spark, "column_profile", {"profile": quality.column_profile(ds), "missing_values": quality.missing_values(ds)}
    )
    return read_published(spark, out, "profile")


def deletion_blockers(spark: SparkSession, folder: str) -> DataFrame:
    return changes.deletion_blockers(load_dataset(spark, folder))


def merge_duplicate_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the learner records of each person; publish all changed tables together."""
    persons, tables = changes.merge_duplicate_learners(
        load_dataset(spark, folder, ["learners", "enrolments", "certificates"])
    )
    out = publish_tables(spark, "merge_duplicate_learners", {"persons": persons, **tables})
    return read_published(spark, out, "persons")


def monthly_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_cash_flow(
        load_dataset(spark, folder, ["payment_log", "enrolments", "courses", "lessons", "ingredient_orders"])
    )


def apply_new_payments(spark: SparkSession, folder: str, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Apply ``new`` log rows to the ``stored`` payments; publish payments and courses."""
    ds = load_dataset(spark, folder, ["enrolments", "courses", "studios"])
    outcomes, table, courses = payments.apply_changes(ds, stored, new)
    out = publish_tables(
        spark, "apply_new_payments", {"outcomes": outcomes, "payments": table, "courses": courses}
    )
    return read_published(spark, out, "outcomes")


def place_courses(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Place the courses of ``requests(position, course_id)``; publish courses and studios."""
    outcomes, courses, studios = allocation.place_courses(
        spark, load_dataset(spark, folder, _ALLOCATION_TABLES), requests
    )
    out = publish_tables(spark, "place_courses", {"outcomes": outcomes, "courses": courses, "studios": studios})
    return read_published(spark, out, "outcomes")
