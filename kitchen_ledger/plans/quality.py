"""Whole-table validation of the school's declared rules, keys and references.

The rules a relational store would check row by row are evaluated here as
one scan per table: each row yields the array of rules it breaks, which is
exploded into ``(table_name, row_key, rule)`` rows.  Key checks group by the
key with partial aggregation; reference checks are anti-joins against the
parent's key column, so only key columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchen_ledger.functions.durations import compare_seconds, with_duration
from kitchen_ledger.schema import (
    DURATION_RULES,
    ENUM_RULES,
    FOREIGN_KEYS,
    LENGTH_RULES,
    OPTIONAL,
    ORDER_COLUMNS,
    RANGE_RULES,
    SCHEMAS,
    TABLE_NAMES,
    UNIQUE_KEYS,
    primary_key,
)

Dataset = dict[str, DataFrame]

PHONE_PATTERN = r"\A\+7[0-9]{10}\z"
#: Rows whose keys one task groups, about.
KEYS_AT_ONCE = 1 << 19
#: Most bad rows of a table whose keys are sent to every task instead of shuffling the table.
FEW_BAD_ROWS = 1 << 17


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(table: str) -> Column:
    """A row's primary key as text."""
    return F.col(primary_key(table)).cast("string")


def _rule_checks(table: str) -> list[tuple[str, Column]]:
    """``(rule, broken)`` pairs for one table; a null ``broken`` passes."""
    checks: list[tuple[str, Column]] = []
    for t, col, bound in RANGE_RULES:
        if t == table:
            checks.append((f"{col}:range", F.col(col) < F.lit(bound)))
    for t, col, least in DURATION_RULES:
        if t == table:
            d = F.col(f"__dur_{col}")
            broken = ~d["parsed"] | (compare_seconds(d) < F.lit(least))
            checks.append((f"{col}:duration", F.when(F.col(col).isNotNull(), broken)))
    for t, col, longest in LENGTH_RULES:
        if t == table:
            checks.append((f"{col}:length", F.char_length(F.col(col)) > F.lit(longest)))
    if table == "learners":
        checks.append(("phone_number:format", ~F.col("phone_number").rlike(PHONE_PATTERN)))
        checks.append(("email:format", ~F.col("email").contains("@")))
    for t, col, values in ENUM_RULES:
        if t == table:
            checks.append((f"{col}:enum", ~F.col(col).isin(*values)))
    return checks


def _with_broken_rules(df: DataFrame, table: str, name: str) -> DataFrame:
    """``df`` with the array ``name`` of the rules that each row breaks."""
    columns = df.columns
    for t, col, _ in DURATION_RULES:
        if t == table:
            df = with_duration(df, col, f"__dur_{col}")
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(rule)) for rule, broken in _rule_checks(table)])
    )
    return df.select(*columns, failed.cast("array<string>").alias(name))


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, row_key, rule)`` for every rule a row of ``df`` breaks."""
    return _with_broken_rules(df, table, "__rules").select(
        F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.explode("__rules").alias("rule")
    )


def with_validity(df: DataFrame, table: str, name: str) -> DataFrame:
    """``df`` with ``name``: whether a row keeps all column rules and lacks no required value."""
    missing = reduce(lambda a, b: a | b, [_missing(table, c) for c in df.columns])
    return _with_broken_rules(df, table, name).withColumn(name, (F.size(name) == 0) & ~missing)


def rule_violations(ds: Dataset) -> DataFrame:
    """Every distinct ``(table_name, row_key, rule)`` broken in the dataset."""
    frames = [table_violations(ds[t], t) for t in TABLE_NAMES if t in ds and _rule_checks(t)]
    return _union_all(frames).distinct()


def _missing(table: str, column: str) -> Column:
    """Whether a row lacks a value that ``column`` must hold."""
    if (table, column) in OPTIONAL:
        return F.lit(False)
    if table == "equipment_moves" and column in ORDER_COLUMNS:
        return F.col(column).isNull() & F.coalesce(F.col("move_kind") == "order", F.lit(False))
    return F.col(column).isNull()


def missing_values(ds: Dataset) -> DataFrame:
    """``(table_name, row_key, column_name)`` for every required value that is missing."""
    frames = []
    for table, df in ds.items():
        missing = F.array_compact(F.array(*[F.when(_missing(table, c), F.lit(c)) for c in df.columns]))
        frames.append(
            df.select(
                F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.explode(missing).alias("column_name")
            )
        )
    return _union_all(frames)


def column_profile(ds: Dataset) -> DataFrame:
    """Stored rows, nulls, exact distinct values and missing required values per column."""
    frames = []
    for table, df in ds.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("stored_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in df.columns],
            *[F.count_distinct(c).alias(f"distinct_{c}") for c in df.columns],
            *[F.count_if(_missing(table, c)).alias(f"missing_{c}") for c in df.columns],
        )
        per_column = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                "stored_rows",
                F.col(f"nulls_{c}").alias("nulls"),
                F.col(f"distinct_{c}").alias("distinct_values"),
                F.col(f"missing_{c}").alias("missing_required"),
            )
            for c in df.columns
        ])
        frames.append(counts.select(F.lit(table).alias("table_name"), F.inline(per_column)))
    return _union_all(frames)


def _repeated_keys(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``keys`` and ``n`` for each key without a null that two or more of the ``rows`` rows hold."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
    # nearly all keys are different, so each task's memory grows with its rows: more rows take more tasks
    dealt = df.where(present).select(*keys).repartition(rows // KEYS_AT_ONCE + 1, *keys)
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_keys(ds: Dataset) -> DataFrame:
    """Primary and unique key values held by two or more rows.

    Comparison is exact; nulls are never keys.
    """
    rules = [(table, "primary", [primary_key(table)]) for table in TABLE_NAMES] + list(UNIQUE_KEYS)
    rows = {table: ds[table].count() for table in TABLE_NAMES if table in ds}
    frames = []
    for table, rule, cols in rules:
        if table not in ds:
            continue
        key = F.concat_ws(" ", *[F.col(c).cast("string") for c in cols])
        frames.append(
            _repeated_keys(ds[table], list(cols), rows[table])
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key_value"), "n")
        )
    return _union_all(frames)


def orphan_rows(ds: Dataset, parents: Collection[str] = TABLE_NAMES) -> DataFrame:
    """Non-null references to one of ``parents`` that name no row there, one row per distinct case."""
    checked = [key for key in FOREIGN_KEYS if key[0] in ds and key[2] in ds and key[2] in parents]
    rows = {table: ds[table].count() for table in {t for child, _, parent, _ in checked for t in (child, parent)}}
    frames = []
    for child, col, parent, parent_col in checked:
        is_list = isinstance(SCHEMAS[child][col].dataType, T.ArrayType)
        ref = F.explode(F.col(col)) if is_list else F.col(col)
        refs = ds[child].select(row_key(child).alias("row_key"), ref.alias("missing_value"))
        parents = ds[parent].select(F.col(parent_col).alias("missing_value"))
        # a task holds its share of the parents' keys and sorts nothing: more rows take more tasks, not more memory
        tasks = (rows[child] + rows[parent]) // KEYS_AT_ONCE + 1
        frames.append(
            refs.where(F.col("missing_value").isNotNull())
            .repartition(tasks, "missing_value")
            .join(parents.repartition(tasks, "missing_value").hint("shuffle_hash"), "missing_value", "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                "row_key",
                F.col("missing_value").cast("bigint").alias("missing_value"),
            )
        )
    return _union_all(frames).distinct()


def bad_row_reasons(ds: Dataset) -> DataFrame:
    """``(table_name, row_key, reasons)`` for every row that fails a check."""
    rules = rule_violations(ds).select("table_name", "row_key", F.col("rule").alias("reason"))
    dup = (
        duplicate_keys(ds)
        .where(F.col("rule") == "primary")
        .select("table_name", F.col("key_value").alias("row_key"), F.lit("primary").alias("reason"))
    )
    return rules.unionByName(dup).unionByName(_orphan_reasons(ds)).groupBy("table_name", "row_key").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons")
    )


def _orphan_reasons(ds: Dataset, parents: Collection[str] = TABLE_NAMES) -> DataFrame:
    return orphan_rows(ds, parents).select(
        "table_name", "row_key", F.concat(F.lit("orphan:"), F.col("column_name")).alias("reason")
    )


def orphan_row_reasons(ds: Dataset, parents: Collection[str] = TABLE_NAMES) -> DataFrame:
    """``(table_name, row_key, reasons)`` for every row with a reference to no row of one of ``parents``."""
    return _orphan_reasons(ds, parents).groupBy("table_name", "row_key").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons")
    )


def _bad_keys(reasons: DataFrame) -> dict[str, DataFrame]:
    """``row_key`` of the bad rows of each table that has any, to be looked up without sorting the table."""
    counts = {r.table_name: r["count"] for r in reasons.groupBy("table_name").count().collect()}
    return {
        table: reasons.where(F.col("table_name") == table)
        .select("row_key")
        .hint("broadcast" if n <= FEW_BAD_ROWS else "shuffle_hash")
        for table, n in counts.items()
    }


def split_clean(ds: Dataset, reasons: DataFrame) -> dict[str, DataFrame]:
    """Each table without its quarantined rows, otherwise unchanged."""
    bad_keys = _bad_keys(reasons)
    clean = {}
    for table in TABLE_NAMES:
        if table not in ds:
            continue
        df = ds[table]
        if table not in bad_keys:
            clean[table] = df
            continue
        bad = bad_keys[table]
        clean[table] = (
            df.withColumn("__key", row_key(table))
            .join(bad, F.col("__key") == F.col("row_key"), "left_anti")
            .drop("__key")
        )
    return clean


def rejected_counts(ds: Dataset, reasons: DataFrame) -> DataFrame:
    """``(table_name, rows_read, rows_rejected)``, counting every stored row."""
    bad_keys = _bad_keys(reasons)
    frames = []
    for table in TABLE_NAMES:
        if table not in ds:
            continue
        rejected = F.lit(0).cast("long")
        if table in bad_keys:
            rows = ds[table].select(row_key(table).alias("row_key"))
            rejected = rows.join(bad_keys[table], "row_key", "left_semi").select(F.count(F.lit(1))).scalar()
        frames.append(
            ds[table].agg(F.count(F.lit(1)).alias("rows_read"))
            .select(F.lit(table).alias("table_name"), "rows_read", rejected.alias("rows_rejected"))
        )
    return _union_all(frames)
