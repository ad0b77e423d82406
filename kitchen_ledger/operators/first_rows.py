"""The first rows of each key, where every key has its own number of rows to take.

A window per key would sort all rows of a key in one task.  Instead all rows are sorted
together and cut into blocks; the number of a key's rows in each block shows which
blocks are taken whole and in which one the key's last row lies, and only that one is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchen_ledger.operators.ids import dense_rank_from

#: Rows in a block.
BLOCK = 1 << 16


def first_rows(df: DataFrame, key: str, take: str, order: Sequence[str | Column], block: int = BLOCK) -> DataFrame:
    """For each ``key`` the first rows in ``order``, as many as its ``take`` column says.

    ``take`` is the same on all rows of a key.  Rows with a null key or ``take`` are left out.
    """
    placed = dense_rank_from(df.where(F.col(key).isNotNull()), order, "__position", F.lit(-1)).withColumn(
        "__block", F.floor(F.col("__position") / block)
    )
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__rows"), F.first(take).alias("__take"))
        .select(key, "__block", "__rows", (F.col("__take") - F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).alias("__left"))
        .where("__left > 0")
    )
    found = placed.join(blocks, [key, "__block"])
    rank = F.row_number().over(Window.partitionBy(key, "__block").orderBy("__position"))
    last = found.where("__rows > __left").withColumn("__rank", rank).where("__rank <= __left")
    return found.where("__rows <= __left").select(*df.columns).union(last.select(*df.columns))
