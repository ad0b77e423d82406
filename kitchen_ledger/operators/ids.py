"""Consecutive numbers for sorted rows without funnelling them through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are range-sorted and written once together with their
partition and place; each partition's row count then gives its offset, and a
row's number is its partition's offset plus its place.  Writing first matters:
a sort that is evaluated twice may cut its partitions at different rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchen_ledger.session import written

#: monotonically_increasing_id() holds the partition above this many bits.
_PLACE_BITS = 33


def dense_rank_from(
    df: DataFrame, order: Sequence[str | Column], out: str, start: Column
) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... in ``order``.

    Rows that tie in ``order`` are numbered in the order they were read, so a
    key that holds much of the table is still spread over many tasks.
    """
    place = "__place"
    sorted_once = written(
        df.withColumn("__read", F.monotonically_increasing_id())
        .orderBy(*order, "__read")
        .drop("__read")
        .withColumn(place, F.monotonically_increasing_id()),
        "sorted",
    )
    part = F.shiftright(place, _PLACE_BITS).alias("__part")
    sizes = sorted_once.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per sorted partition, so this side stays small at any input size
    offsets = sizes.select(
        F.col("__part"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        sorted_once.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(
            out,
            (start + F.col("__offset") + F.col(place).bitwiseAND((1 << _PLACE_BITS) - 1) + 1)
            .cast("bigint"),
        )
        .drop("__part", place, "__offset")
    )
