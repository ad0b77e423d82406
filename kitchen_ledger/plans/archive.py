"""Moving finished courses, with all that depends on them, into an archive.

What depends on a course follows from the declared references: its lessons, enrolments and
certificates, then the orders, requirements and ledger rows of those lessons and the
payments of those enrolments.  Course types, studios, instructors and learners stay, as other
courses need them too; the archive gets copies of those that its rows name, so that it can be
read on its own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.schema import FOREIGN_KEYS, SCHEMAS, primary_key
from kitchen_ledger.session import checkpointed, written

Dataset = dict[str, DataFrame]

#: Tables whose rows are copied, those that name others among them first.
SHARED = ("instructors", "learners", "studios", "course_types")


def finished_courses(ds: Dataset, before: dt.date) -> DataFrame:
    """``course_id`` of the courses that start, with all their lessons, before a date."""
    open_lessons = ds["lessons"].where(F.coalesce(F.col("start_date_time") >= F.lit(before).cast("timestamp_ntz"), F.lit(True)))
    started = ds["courses"].where(F.col("course_start_date") < F.lit(before))
    return started.join(open_lessons.select("course_id"), "course_id", "left_anti").select("course_id")


def _named(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    is_list = SCHEMAS[table][column].dataType.typeName() == "array"
    return df.select((F.explode(column) if is_list else F.col(column)).alias(key))


def split_archive(ds: Dataset, before: dt.date, archive: Dataset | None = None) -> tuple[Dataset, Dataset, Dataset]:
    """``(live, moved, copied)`` tables when courses finished before a date are archived.

    ``copied`` leaves out rows whose key ``archive``, the tables archived earlier, has already.
    Rows that name no stored parent stay live unless another reference takes them along.
    """
    leaving = {"courses": checkpointed(finished_courses(ds, before))}
    live, moved = dict(ds), {}
    for table in [t for t in SCHEMAS if t not in SHARED]:
        key = primary_key(table)
        if table not in leaving:
            # every table that isn't shared depends on one other that isn't either
            column, parent = next((c, p) for child, c, p, _ in FOREIGN_KEYS if child == table and p not in SHARED)
            gone = leaving[parent].withColumnRenamed(primary_key(parent), column)
        else:
            column, gone = key, leaving[table]
        # both sides, and what depends on them, come from one join of the whole table
        gone = gone.distinct().withColumn("__leaves", F.lit(True))
        parted = written(ds[table].join(gone, column, "left").select(*ds[table].columns, "__leaves"), "archive")
        moved[table] = parted.where("__leaves").drop("__leaves")
        live[table] = parted.where("__leaves is null").drop("__leaves")
        if any(parent == table for _, _, parent, _ in FOREIGN_KEYS) and table not in leaving:
            leaving[table] = moved[table].select(key)
    copied: Dataset = {}
    for table in SHARED:
        key = primary_key(table)
        archived = moved | copied
        names = [_named(archived[child], child, c, key) for child, c, parent, _ in FOREIGN_KEYS if parent == table and child in archived]
        copied[table] = ds[table].join(reduce(DataFrame.union, names), key, "left_semi")
        if archive:
            copied[table] = copied[table].join(archive[table], key, "left_anti")
        copied[table] = copied[table].select(*ds[table].columns)
    return live, moved, copied
