"""Integrity-preserving changes: appends with defaults, deletes, re-keying.

The rules a relational store enforces on each statement are applied to whole
request tables.  Blocking references are found with semi-joins on key
columns only, deletions are anti-joins, and re-keying is a left join of each
referencing column to an ``(old, new)`` mapping.  Inputs are never changed:
the functions return new tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchen_ledger.operators.ids import dense_rank_from
from kitchen_ledger.plans.allocation import timetable_pairs
from kitchen_ledger.plans.analytics import learner_identity_clusters
from kitchen_ledger.schema import ALL_SCHEMAS, FOREIGN_KEYS, FREE, MEDICINE_FOREIGN_KEYS, SCHEMAS, key_columns, primary_key
from kitchen_ledger.session import written

Dataset = dict[str, DataFrame]


def column_defaults() -> dict[str, dict[str, Column]]:
    """Values that fill omitted columns of appended rows, per table."""
    return {
        "studios": {"status": F.lit(FREE)},
        "courses": {"number_of_classes_held": F.lit(0), "number_of_members": F.lit(0)},
        "ingredient_orders": {"order_time": F.localtimestamp()},
    }


def append_rows(ds: Dataset, table: str, rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``table`` with fresh surrogate keys and defaults.

    Keys continue after the greatest existing key, in ``order``.  A column
    missing from ``rows`` takes its default (or null); a column present with
    a null keeps the null.  Returns ``(appended, table_after)``; the
    appended rows keep any extra columns of ``rows``.
    """
    schema = SCHEMAS[table]
    pk = primary_key(table)
    existing = ds[table]
    top = existing.select(F.coalesce(F.max(pk), F.lit(0))).scalar()
    keyed = dense_rank_from(rows, order, pk, top)
    defaults = column_defaults().get(table, {})
    for field in schema.fields:
        if field.name not in keyed.columns:
            value = defaults.get(field.name, F.lit(None))
            keyed = keyed.withColumn(field.name, value.cast(field.dataType))
    extra = [c for c in keyed.columns if c not in schema.fieldNames()]
    appended = keyed.select(*schema.fieldNames(), *extra)
    after = existing.unionByName(appended.select(*schema.fieldNames()))
    return appended, after


def delete_with_restrict(
    parent: DataFrame, key: str, requested: DataFrame, references: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Delete ``requested`` keys of ``parent`` as one statement.

    ``references`` maps a table name to a one-column DataFrame of values
    referencing ``key``.  A referenced key is blocked, and one blocked key
    rejects the whole request.  Returns ``(outcomes, parent_after)``.
    """
    req = requested.select(key).distinct()
    hits = [
        refs.select(F.col(refs.columns[0]).alias(key))
        .join(req, key, "left_semi")
        .distinct()
        .withColumn("blocker", F.lit(name))
        for name, refs in references.items()
    ]
    blockers = reduce(lambda a, b: a.unionByName(b), hits).groupBy(key).agg(
        F.array_sort(F.collect_set("blocker")).alias("blockers")
    )
    judged = req.join(blockers, key, "left").withColumn(
        "blockers", F.coalesce(F.col("blockers"), F.array().cast("array<string>"))
    )
    any_blocked = not judged.where(F.size("blockers") > 0).isEmpty()
    outcomes = judged.select(
        key,
        "blockers",
        F.when(F.size("blockers") > 0, F.lit("blocked"))
        .otherwise(F.lit("rejected" if any_blocked else "deleted"))
        .alias("outcome"),
    )
    after = parent if any_blocked else parent.join(req, key, "left_anti")
    return outcomes, after


def delete_instructors(ds: Dataset, requested: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete instructors, each request on its own.

    A lesson of the instructor blocks the delete, and so does a non-empty
    skill list (skill pairs are keyed on the instructor and cannot be
    emptied).  Timetable assignments of a deleted instructor stay, with no
    instructor.  Returns ``(outcomes, instructors_after, orphaned_timetable)``.
    """
    key = "personnel_id"
    req = requested.select(key).distinct()
    inst = ds["instructors"]
    taught = ds["lessons"].select(key).join(req, key, "left_semi").distinct().withColumn(
        "lessons", F.lit(True)
    )
    judged = (
        req.join(inst.select(key, "skill_type_ids", "assigned_type_ids"), key, "left")
        .join(taught, key, "left")
        .withColumn(
            "blockers",
            F.array_compact(
                F.array(
                    F.when(F.col("lessons"), F.lit("lessons")),
                    F.when(F.coalesce(F.size("skill_type_ids"), F.lit(0)) > 0, F.lit("skills")),
                )
            ),
        )
    )
    deleted = F.size("blockers") == 0
    outcomes = judged.select(
        key,
        "blockers",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("blocked")).alias("outcome"),
        F.when(deleted, F.coalesce(F.size("assigned_type_ids"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("orphaned_assignments"),
    )
    gone = outcomes.where(F.col("outcome") == "deleted").select(key)
    after = inst.join(gone, key, "left_anti")
    orphaned = (
        inst.join(gone, key, "left_semi")
        .select(F.explode("assigned_type_ids").alias("type_id"))
        .select(F.lit(None).cast("bigint").alias(key), "type_id")
    )
    return outcomes, after, orphaned


# Columns that reference courses.course_id and follow it on re-keying.
COURSE_REFERENCES = (("lessons", "course_id"), ("enrolments", "course_id"), ("certificates", "course_id"))


def rekey_courses(ds: Dataset, mapping: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change course ids by ``mapping(old, new)`` and cascade to references.

    Only ids present in ``courses`` change; references to other ids stay.
    Returns ``(counts, tables)`` with ``rows_changed`` per referencing column.
    """
    valid = mapping.join(
        ds["courses"].select(F.col("course_id").alias("old")), "old", "left_semi"
    ).select("old", "new")
    tables = {}
    counts = []
    for table, col in (("courses", "course_id"), *COURSE_REFERENCES):
        df = ds[table]
        joined = df.join(valid, df[col] == valid["old"], "left")
        tables[table] = joined.withColumn(col, F.coalesce(F.col("new"), F.col(col))).select(
            *df.columns
        )
        counts.append(
            joined.agg(F.count("new").alias("rows_changed")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "rows_changed"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts), tables


# References that become null when their parent row goes.  Every other reference
# blocks the delete, also skills and intolerances: they are keyed on both of their
# parents, and a key can't become null.
SET_NULL_REFERENCES = {("instructors", "assigned_type_ids")}


def _is_list(table: str, column: str) -> bool:
    return isinstance(ALL_SCHEMAS[table][column].dataType, T.ArrayType)


def _references(ds: Dataset, parent: str, column: str) -> list[tuple[str, str]]:
    """``(table, column)`` of every reference to ``column`` of ``parent`` in the given tables."""
    every = FOREIGN_KEYS + MEDICINE_FOREIGN_KEYS
    return [(child, col) for child, col, table, key in every if (table, key) == (parent, column) and child in ds]


def delete_rows(ds: Dataset, table: str, requested: DataFrame) -> tuple[DataFrame, Dataset]:
    """Delete ``requested`` keys of ``table`` as one statement.

    ``requested`` has the columns of the table's key.  Every declared reference to
    ``table`` blocks, or loses its parent where it may (timetable assignments).  An
    instructor's skills block too; the timetable assignments of a deleted instructor go on
    without one, as ``unassigned_types(type_id)`` of the result.  One blocked key rejects the
    whole request; nothing changes then.  Returns ``(outcomes, dataset_after)`` with the key,
    ``blockers`` and ``outcome``.
    """
    key, columns = primary_key(table), key_columns(table)
    req = requested.select(*columns).distinct()
    restrict: dict[str, DataFrame] = {}
    nulling = []
    for child, col in _references(ds, table, key):
        if (child, col) in SET_NULL_REFERENCES:
            nulling.append((child, col))
            continue
        refs = ds[child].select((F.explode(col) if _is_list(child, col) else F.col(col)).alias(key))
        name = "skills" if _is_list(child, col) else child
        restrict[name] = restrict[name].unionByName(refs) if name in restrict else refs
    if table == "instructors":
        restrict["skills"] = ds[table].where(F.size("skill_type_ids") > 0).select(key)
    if restrict:
        outcomes, parent_after = delete_with_restrict(ds[table], key, req, restrict)
    else:
        outcomes = req.select(*columns, F.array().cast("array<string>").alias("blockers"), F.lit("deleted").alias("outcome"))
        parent_after = ds[table].join(req, columns, "left_anti").select(*ds[table].columns)
    gone = outcomes.where(F.col("outcome") == "deleted").select(*columns)
    after = dict(ds, **{table: parent_after})
    for child, col in nulling:
        after[child] = _null_list_elements(ds[child], col, gone.select(F.col(key).alias("__v")))
    if table == "instructors":
        after["unassigned_types"] = ds[table].join(gone, key, "left_semi").select(F.explode("assigned_type_ids").alias("type_id"))
    return outcomes, after


def _null_list_elements(df: DataFrame, col: str, gone: DataFrame) -> DataFrame:
    """``df`` with elements of list ``col`` found in ``gone(__v)`` set to null.

    Lists are taken apart with their positions, matched against ``gone``
    with a join and put back together per row, so no set of keys is
    gathered in one place.
    """
    pk = df.columns[0]
    parts = df.select(pk, F.posexplode(col).alias("__pos", "__v"))
    marked = parts.join(gone.withColumn("__gone", F.lit(True)), "__v", "left")
    rebuilt = marked.groupBy(pk).agg(
        F.array_sort(
            F.collect_list(
                F.struct("__pos", F.when(F.col("__gone").isNull(), F.col("__v")).alias("__value"))
            )
        ).alias("__parts")
    )
    return (
        df.join(rebuilt, pk, "left")
        .withColumn(
            col,
            F.when(F.col("__parts").isNull(), F.col(col)).otherwise(
                F.transform("__parts", lambda x: x["__value"])
            ),
        )
        .select(*df.columns)
    )


def _map_list_elements(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """``df`` with elements of list ``col`` replaced through ``mapping(old, new)``."""
    pk = df.columns[0]
    parts = df.select(pk, F.posexplode(col).alias("__pos", "__v"))
    mapped = parts.join(mapping.withColumnRenamed("old", "__v"), "__v", "left")
    rebuilt = mapped.groupBy(pk).agg(
        F.array_sort(
            F.collect_list(F.struct("__pos", F.coalesce(F.col("new"), F.col("__v")).alias("__value")))
        ).alias("__parts")
    )
    return (
        df.join(rebuilt, pk, "left")
        .withColumn(
            col,
            F.when(F.col("__parts").isNull(), F.col(col)).otherwise(
                F.transform("__parts", lambda x: x["__value"])
            ),
        )
        .select(*df.columns)
    )


def rekey(ds: Dataset, table: str, mapping: DataFrame) -> tuple[DataFrame, Dataset]:
    """Change keys of ``table`` by ``mapping(old, new)``, following references as far as they go.

    A column that follows its parent may be referenced itself, as a kit is by its
    items; its references then follow it in turn.  Only keys that are present change, so
    references to missing parents stay.  Returns ``(counts, dataset_after)``
    with ``rows_changed`` per (table, column), lists counting rows with a
    changed element.
    """
    after, counts = dict(ds), []
    waiting = [(table, primary_key(table), mapping)]
    while waiting:
        parent, key, changes = waiting.pop(0)
        present = changes.join(ds[parent].select(F.col(key).alias("old")), "old", "left_semi").select("old", "new")
        if parent == table:
            after[parent], changed = _followed(after[parent], parent, key, present)
            counts.append(_count_of(changed, parent, key))
        for child, col in _references(ds, parent, key):
            after[child], changed = _followed(after[child], child, col, present)
            counts.append(_count_of(changed, child, col))
            if _references(ds, child, col):
                waiting.append((child, col, present))
    return reduce(DataFrame.unionByName, counts), after


def _followed(df: DataFrame, table: str, column: str, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``column`` changed by ``mapping(old, new)``, and its rows that change."""
    if _is_list(table, column):
        changed = df.select(df.columns[0], F.explode(column).alias("old")).join(mapping, "old", "left_semi").select(df.columns[0]).distinct()
        return _map_list_elements(df, column, mapping), changed
    joined = df.join(mapping, df[column] == mapping["old"], "left")
    return joined.withColumn(column, F.coalesce(F.col("new"), F.col(column))).select(*df.columns), joined.where("new is not null")


def _count_of(changed: DataFrame, table: str, column: str) -> DataFrame:
    return changed.agg(F.count(F.lit(1)).alias("rows_changed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows_changed"
    )


def deletion_blockers(ds: Dataset) -> DataFrame:
    """What would block the deletion of each row that other rows can reference.

    ``blockers`` names the tables that hold a reference to the row, or
    ``skills`` where an instructor has skills or a course type is one.
    Timetable entries never block; ``unassigned`` counts those that would lose
    their instructor or course type with the row.
    """
    def named(df: DataFrame, parent: str, key: Column, value: Column) -> DataFrame:
        return df.select(F.lit(parent).alias("table_name"), key.alias("row_key"), value)

    plain = [fk for fk in FOREIGN_KEYS if not isinstance(SCHEMAS[fk[0]][fk[1]].dataType, T.ArrayType)]
    skilled = ds["instructors"].where(F.size("skill_type_ids") > 0)
    skill = F.lit("skills").alias("blocker")
    references = [named(ds[child], parent, F.col(col), F.lit(child).alias("blocker")) for child, col, parent, _ in plain]
    references += [
        named(skilled, "instructors", F.col("personnel_id"), skill),
        named(skilled, "course_types", F.explode("skill_type_ids"), skill),
    ]
    blockers = reduce(DataFrame.unionByName, references).groupBy("table_name", "row_key").agg(
        F.array_sort(F.collect_set("blocker")).alias("blockers")
    )
    entries = timetable_pairs(ds["instructors"])
    one = F.lit(1).alias("entry")
    unassigned = (
        named(entries, "instructors", F.col("personnel_id"), one)
        .unionByName(named(entries, "course_types", F.col("type_id"), one))
        .groupBy("table_name", "row_key")
        .agg(F.count("entry").alias("unassigned"))
    )
    parents = sorted({parent for _, _, parent, _ in FOREIGN_KEYS})
    rows = reduce(
        DataFrame.unionByName,
        [ds[p].select(F.lit(p).alias("table_name"), F.col(primary_key(p)).alias("row_key")) for p in parents],
    )
    return (
        rows.join(blockers, ["table_name", "row_key"], "left")
        .join(unassigned, ["table_name", "row_key"], "left")
        .select(
            "table_name",
            "row_key",
            F.coalesce("blockers", F.array().cast("array<string>")).alias("blockers"),
            F.col("blockers").isNull().alias("deletable"),
            F.coalesce("unassigned", F.lit(0)).cast("bigint").alias("unassigned"),
        )
    )


def merge_duplicate_learners(ds: Dataset) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One learner record per person, with the person's enrolments and certificates.

    Records that share a phone or an e-mail, also through others, are one
    person, whose lowest ``client_id`` survives.  Returns ``(persons, tables)``:
    a row for each person that had several records, and the three tables after
    the merge with ``merged_learners``, from removed to surviving ``client_id``.
    """
    people = written(learner_identity_clusters(ds), "merged-learners")
    merged = people.where(F.col("client_id") != F.col("cluster_id")).select(
        "client_id", F.col("cluster_id").alias("survivor")
    )
    # merged records grow with the learners, so they are never sent through the driver
    merged = merged.hint("merge")
    tables = {"learners": ds["learners"].join(merged, "client_id", "left_anti").select(*ds["learners"].columns)}
    counts = merged.groupBy("survivor").agg(F.count(F.lit(1)).alias("records_removed"))
    for name in ("enrolments", "certificates"):
        moved = ds[name].join(merged, "client_id", "left")
        tables[name] = moved.withColumn("client_id", F.coalesce("survivor", "client_id")).select(*ds[name].columns)
        counts = counts.join(
            moved.groupBy("survivor").agg(F.count(F.lit(1)).alias(f"{name}_moved")).hint("merge"), "survivor", "left"
        )
    repeated = (
        tables["enrolments"].groupBy(F.col("client_id").alias("survivor"), "course_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) & F.col("course_id").isNotNull())
        .groupBy("survivor")
        .agg(F.count(F.lit(1)).alias("repeated_courses"))
    )
    persons = counts.join(repeated.hint("merge"), "survivor", "left").na.fill(0).withColumnRenamed("survivor", "client_id")
    return persons, tables | {"merged_learners": merged}
