"""Overlapping intervals within a key, without comparing every pair.

Each interval is filed at the *level* whose bucket length is the first of
``base * factor^level`` to reach its own length, so it spans at most two
buckets of that level.  Every interval is also indexed by the bucket of its
start at each level used by its key.  An interval ``a`` then meets only the
intervals whose start falls in its own one or two buckets, a window at most
``2 * factor`` times its length; the exact test runs on those candidates.
Each overlapping pair is found once: at the level of the pair's earlier
interval and in the bucket where the later one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 16


def overlapping_pairs(
    df: DataFrame,
    key: str,
    ident: str,
    start: str,
    end: str,
    base: int,
    factor: int = 4,
) -> DataFrame:
    """Pairs of intervals of one ``key`` whose half-open spans intersect.

    ``start`` and ``end`` are integral columns (``end > start``; empty
    intervals are ignored).  Returns ``key, a_<ident>, b_<ident>, a_start,
    a_end, b_start, b_end`` where ``a`` is the interval that starts first
    (then has the lower ``ident``).
    """
    rows = df.select(key, ident, start, end).where(F.col(end) > F.col(start))
    length = F.col(end) - F.col(start)
    level = F.least(
        F.lit(LEVELS - 1),
        F.greatest(
            F.lit(0),
            F.ceil(F.log(float(factor), length.cast("double") / F.lit(float(base)))).cast("int"),
        ),
    )
    size = F.lit(base).cast("bigint") * F.pow(F.lit(factor), F.col("level")).cast("bigint")
    firsts = rows.withColumn("level", level).withColumn(
        "level",
        # guard against floating error in the logarithm
        F.when(size < length, F.col("level") + 1).otherwise(F.col("level")),
    )
    size = F.lit(base).cast("bigint") * F.pow(F.lit(factor), F.col("level")).cast("bigint")
    a_side = firsts.select(
        key,
        F.col(ident).alias("a_id"),
        F.col(start).alias("a_start"),
        F.col(end).alias("a_end"),
        "level",
        F.explode(
            F.sequence(F.floor(F.col(start) / size), F.floor((F.col(end) - 1) / size))
        ).alias("bucket"),
    )
    used = firsts.groupBy(key).agg(F.collect_set("level").alias("levels"))
    b_side = (
        rows.join(used, key)
        .select(key, ident, start, end, F.explode("levels").alias("level"))
        .select(
            key,
            F.col(ident).alias("b_id"),
            F.col(start).alias("b_start"),
            F.col(end).alias("b_end"),
            "level",
            F.floor(F.col(start) / size).alias("bucket"),
        )
    )
    first_is_a = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id"))
    )
    return (
        a_side.join(b_side, [key, "level", "bucket"])
        .where(first_is_a & (F.col("b_start") < F.col("a_end")))
        .select(
            key,
            F.col("a_id").alias(f"a_{ident}"),
            F.col("b_id").alias(f"b_{ident}"),
            "a_start",
            "a_end",
            "b_start",
            "b_end",
        )
    )
