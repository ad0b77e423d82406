"""Loading the school's tables row by row as a store with constraints would, but in bulk.

Tables load parents first.  A row is turned away for the first of three reasons:

* ``rule``: it breaks a column rule or lacks a required value;
* ``parent``: it refers to a row that wasn't loaded, so one bad row takes along all below it;
* ``taken``: a row loaded earlier, in order of the primary key, has one of its unique keys.

What is loaded keeps all rules, keys and references, and loads again in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kitchen_ledger.operators.claims import refused_claims
from kitchen_ledger.plans.quality import with_validity
from kitchen_ledger.schema import FOREIGN_KEYS, SCHEMAS, TABLE_NAMES, UNIQUE_KEYS, primary_key
from kitchen_ledger.session import written

Dataset = dict[str, DataFrame]

#: Feeds that may deliver a row again under the same key; its copies are one row.
FEEDS = ("payment_log", "equipment_moves")
REASONS = ("rule", "parent", "taken")


def _references(table: str, lists: bool) -> list[tuple[str, str]]:
    """``(column, parent)`` of the table's references, either those in lists or the others."""
    is_list = {f.name: f.dataType.typeName() == "array" for f in SCHEMAS[table]}
    return [(column, parent) for child, column, parent, _ in FOREIGN_KEYS if child == table and is_list[column] == lists]


def _without_copies(df: DataFrame, table: str) -> DataFrame:
    """One row per key; rows without a key are no copies of each other."""
    key = F.col(primary_key(table))
    own = df.withColumn("__own", F.when(key.isNull(), F.monotonically_increasing_id()))
    return own.dropDuplicates([primary_key(table), "__own"]).drop("__own")


def _judged(df: DataFrame, table: str, loaded: Dataset) -> tuple[DataFrame, dict[str, int]]:
    """``df`` with ``reason``, null on rows to load, and the number of rows by what became of them."""
    columns = df.columns
    rows = with_validity(_without_copies(df, table) if table in FEEDS else df, table, "__valid")
    orphan = F.lit(False)
    for column, parent in _references(table, lists=False):
        # only the different references meet the parent's keys; the rows then look up the unknown ones, mostly few
        keys = loaded[parent].select(F.col(primary_key(parent)).alias(f"__{column}"))
        named = df.select(F.col(column).alias(f"__{column}")).where(F.col(column).isNotNull()).distinct()
        unknown = written(named.join(keys, f"__{column}", "left_anti"), "load")
        rows = rows.join(unknown, F.col(column) == F.col(f"__{column}"), "left")
        orphan = orphan | F.col(f"__{column}").isNotNull()
    # equal rows differ in the last part only, so it doesn't matter which of them comes first
    turn = F.struct(primary_key(table), F.xxhash64(*columns).alias("hash"), F.monotonically_increasing_id().alias("row"))
    reason = F.when(~F.col("__valid"), "rule").when(orphan, "parent")
    seen = Observation()
    rows = rows.select(*columns, reason.alias("reason"), turn.alias("__turn")).observe(
        seen,
        F.count(F.lit(1)).alias("source_rows"),
        *[F.count_if(F.col("reason") == found).alias(found) for found in ("rule", "parent")],
    )
    rows = written(rows, "load")
    keys = [columns for t, _, columns in UNIQUE_KEYS if t == table]
    if table not in FEEDS:  # no two rows of a feed have the same key once it is without copies
        keys.append((primary_key(table),))
    refused = refused_claims(rows.where("reason is null"), "__turn", keys)
    if refused is not None:
        late = refused.withColumn("__late", F.lit("taken"))
        rows = rows.join(late, "__turn", "left").withColumn("reason", F.coalesce("reason", "__late"))
    return rows.select(*columns, "reason"), seen.get | {"taken": refused.count() if refused is not None else 0}


def _only_loaded(df: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``df`` with the list ``column`` cut down to keys of ``parent``, in their old order."""
    key = primary_key(table)
    elements = df.select(key, F.posexplode(column).alias("__at", parent_key)).join(parent, parent_key, "left_semi")
    kept = elements.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("__at", parent_key))).alias("__kept"))
    some = F.coalesce(F.col(f"__kept.{parent_key}"), F.array().cast(SCHEMAS[table][column].dataType))
    return df.join(kept, key, "left").withColumn(column, F.when(F.col(column).isNotNull(), some)).select(*df.columns)


def split_valid(ds: Dataset) -> tuple[Dataset, Dataset, DataFrame]:
    """``(loaded, turned_away, counts)`` of all tables.

    Rows turned away keep their columns and get a ``reason``.  References in lists turn no row
    away; elements that name no loaded row are removed.  ``counts`` has a row for each table.
    """
    loaded: Dataset = {}
    away: Dataset = {}
    counts = []
    for table in TABLE_NAMES:  # parents come before the tables that refer to them
        rows, numbers = _judged(ds[table], table, loaded)
        away[table] = rows.where("reason is not null")
        loaded[table] = rows.where("reason is null").drop("reason")
        for column, parent in _references(table, lists=True):
            loaded[table] = _only_loaded(loaded[table], table, column, loaded[parent], primary_key(parent))
        turned_away = [numbers[reason] for reason in REASONS]
        counts.append((table, numbers["source_rows"], *turned_away, numbers["source_rows"] - sum(turned_away)))
    columns = ["source_rows", *REASONS, "loaded_rows"]
    schema = ", ".join(["table_name string", *[f"{column} bigint" for column in columns]])
    return loaded, away, ds[TABLE_NAMES[0]].sparkSession.createDataFrame(counts, schema)
