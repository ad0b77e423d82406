"""Documents with equal texts, found by sorting the texts themselves.

Splitters sampled from the leading characters cut the texts into ranges, one task
sorts each range on disk, and equal texts end up side by side, where each is
compared in full with the one before it.  A text that makes up a notable part of
the corpus is sorted in pieces, one for each part of the input, so that no task
gets all of its copies; the first text of each piece then joins the pieces up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import table
from kitchen_ledger.session import written

#: Characters that decide the range of a text.
LEAD = 32
#: A text with over one in COMMON rows is sorted in pieces, so there are fewer than COMMON of them.
COMMON = 10_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """``text`` with A to Z in lower case; empty for null."""
    return F.coalesce(F.translate(text, _UPPER, _UPPER.lower()), F.lit(""))


def copy_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """``(<ident>, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows form a group when their texts are equal but for the case of A to Z; a null
    text counts as an empty one.  The row with the ``smallest`` or ``largest``
    identifier stays.  A row without an identifier stays only where none has one, and
    of rows that repeat the identifier one stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    rows = docs.select(F.col(ident).alias("id"), normalised(F.col(text)).alias("text"))
    hashed = F.xxhash64("text").alias("hash")
    total = rows.select(F.count(F.lit(1))).scalar()
    # fewer than COMMON rows, whatever the input
    common = rows.groupBy(hashed).count().where(F.col("count") * COMMON > total).select("hash", F.lit(True).alias("common"))
    row = F.monotonically_increasing_id()
    placed = (
        rows.select("id", "text", hashed, row.alias("row")).join(F.broadcast(common), "hash", "left")
        # the upper bits of a row number are its part of the input
        .withColumn("piece", F.when(F.col("common"), F.shiftright("row", 33)).otherwise(F.lit(-1)))
        .withColumn("lead", F.substring("text", 1, LEAD))
        .repartitionByRange("lead", "hash", "piece")
    )
    in_order = Window.partitionBy("lead", "hash", "piece").orderBy("text", "row")
    first = ~F.col("text").eqNullSafe(F.lag("text").over(in_order))
    sorted_rows = written(
        placed.withColumn("first", first)
        .withColumn("head", F.last(F.when(F.col("first"), F.col("row")), ignorenulls=True).over(in_order))
        .select(
            "id", "row", "head", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.when(F.col("first") & F.col("common"), F.col("text")).alias("text"),
        ),
        "copies",
    )
    choice = F.struct(F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull(), "id", "row")
    best = F.min if keep == "smallest" else F.max
    runs = sorted_rows.groupBy("head").agg(
        F.count(F.lit(1)).alias("n"), best(choice).alias("stays"), F.max("text").alias("text")
    )
    whole = runs.where("text is null").select("head", "n", "stays")
    # one row per common text and part of the input
    same = Window.partitionBy("text")
    joined = runs.where("text is not null").select("head", F.sum("n").over(same).alias("n"), best("stays").over(same).alias("stays"))
    return sorted_rows.drop("text").join(whole.union(joined), "head").select(
        F.col("id").alias(ident), F.col("stays.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the newest one of equal text, which stays."""
    return copy_groups(table(spark, folder, "documents"), keep="largest")
