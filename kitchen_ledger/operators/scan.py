"""Skew-safe running aggregates and previous-row look-ups.

A window partitioned by a key sends every row of that key to one task, so a
key holding a large share of the rows stalls the stage.  These helpers split
each key's rows into *buckets* of its ordering (a range of sequence numbers,
a calendar day, ...), compute the window inside each ``(key, bucket)`` and
then carry the totals of earlier buckets forward.  The carried totals form a
small table (one row per key and bucket), so the only unsplit window runs
over that table.

The bucket expression must be non-decreasing in the window order.  Window
orders should be total (end with a unique column) so results are
repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}

_B = "__bucket"


def _combine(op: str, local: Column, carried: Column) -> Column:
    if op == "sum":
        return F.when(local.isNull() & carried.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))
        )
    if op == "min":
        return F.least(local, carried)
    return F.greatest(local, carried)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    specs: dict[str, tuple],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``specs`` maps an output column to ``(op, column)`` or ``(op, column,
    inclusive)`` with ``op`` one of ``sum``, ``min``, ``max``.  An inclusive
    value covers the row itself; otherwise only rows before it (null for
    the first row of a key).  ``inclusive`` is the default for specs that
    do not say.
    """
    keys = list(keys)
    full = {out: (spec[0], spec[1], spec[2] if len(spec) > 2 else inclusive) for out, spec in specs.items()}
    local = df.withColumn(_B, bucket)
    part = Window.partitionBy(*keys, _B).orderBy(*order)
    for out, (op, col, incl) in full.items():
        frame = part.rowsBetween(Window.unboundedPreceding, Window.currentRow if incl else -1)
        local = local.withColumn(f"__l_{out}", _AGG[op](col).over(frame))
    columns = {(op, col) for op, col, _ in full.values()}
    totals = local.groupBy(*keys, _B).agg(
        *[_AGG[op](col).alias(f"__t_{op}_{col}") for op, col in columns]
    )
    w_prev = (
        Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        if keys
        else Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = totals.select(
        *keys,
        _B,
        *[_AGG[op](f"__t_{op}_{col}").over(w_prev).alias(f"__p_{op}_{col}") for op, col in columns],
    )
    joined = local.join(carried, [*keys, _B], "left")
    for out, (op, col, _) in full.items():
        joined = joined.withColumn(out, _combine(op, F.col(f"__l_{out}"), F.col(f"__p_{op}_{col}")))
    return joined.drop(
        _B, *[f"__l_{out}" for out in full], *[f"__p_{op}_{col}" for op, col in columns]
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><column>`` holding the previous row's values per key.

    The previous row is the greatest row below this one in ``order``; the
    first row of a key gets nulls.  Order columns must be non-null.
    """
    keys = list(keys)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(f"v_{v}") for v in values])
    local = df.withColumn(_B, bucket).withColumn("__packed", packed)
    w_local = Window.partitionBy(*keys, _B).orderBy(*order)
    local = local.withColumn("__lag", F.lag("__packed").over(w_local))
    last = local.groupBy(*keys, _B).agg(F.max("__packed").alias("__last"))
    w_prev = (
        Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
        if keys
        else Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = last.select(*keys, _B, F.max("__last").over(w_prev).alias("__carried"))
    joined = local.join(carried, [*keys, _B], "left")
    prev = F.coalesce(F.col("__lag"), F.col("__carried"))
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", prev[f"v_{v}"])
    return joined.drop(_B, "__packed", "__lag", "__carried")


def seq_bucket(seq: Column, width: int = 1 << 20) -> Column:
    """Bucket of a sequence number: consecutive ranges of ``width`` values."""
    return F.floor(seq / F.lit(width)).cast("bigint")
