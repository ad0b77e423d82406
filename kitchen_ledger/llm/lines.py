"""Removal of boilerplate lines that appear on many sites.

For every distinct line a HyperLogLog sketch of its sites is merged by
aggregation, so a line on a million pages costs one small row per task.  Lines
whose estimate lies near the limit get an exact count of their sites.  Lines on
enough sites are then cut out of every text that has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import WORD, spare, table
from kitchen_ledger.session import written

#: A line on so many sites is boilerplate.
SITES = 5
#: Sketches have 2^LOG_BUCKETS buckets; estimates are recounted within NEAR of the limit,
#: three times their standard error of 1.04 / sqrt(2^LOG_BUCKETS).
LOG_BUCKETS = 10
NEAR = 3 * 1.04 / (1 << LOG_BUCKETS) ** 0.5


def boilerplate(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """The ``line`` values of ``lines(line, site)`` that at least ``sites`` distinct sites have."""
    spread = written(
        lines.where("site is not null").groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_BUCKETS))).alias("sites")
        ).where(F.col("sites") >= sites * (1 - NEAR)),
        "lines",
    )
    near = spread.where(F.col("sites") <= sites * (1 + NEAR))
    exact = (
        lines.where("site is not null").join(near, "line", "left_semi").distinct()
        .groupBy("line").count().where(F.col("count") >= sites)
    )
    return spread.where(F.col("sites") > sites * (1 + NEAR)).select("line").union(exact.select("line"))


def without_boilerplate(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and their number as ``lines_removed``.

    Lines end at ``\\n`` and count as equal when they match exactly; lines
    without a word stay.  Documents without a site are cleaned but count to no
    site.  A null text stays null; a text of boilerplate alone becomes empty.  A
    column ``lines_removed`` is replaced.
    """
    docs = docs.drop("lines_removed")
    text, cut, kept = spare(docs, "text_hash", "cut", "kept")
    split = F.split("text", "\n")
    lines = written(
        docs.select(F.xxhash64("text").alias("text_hash"), F.col(site).cast("string").alias("site"), F.explode(split).alias("line"))
        .where(F.col("line").rlike(WORD))
        .select("text_hash", "site", F.xxhash64("line").alias("line")),
        "lines",
    )
    common = written(boilerplate(lines.select("line", "site"), sites), "lines")
    cuts = written(
        lines.select("text_hash", "line").join(common, "line")
        .groupBy(F.col("text_hash").alias(text)).agg(F.collect_set("line").alias(cut)),
        "lines",
    )
    stays = F.filter(split, lambda line: ~F.array_contains(cut, F.xxhash64(line)))
    return (
        # the same join whatever the size of the cuts, so that the work grows in proportion to the texts
        docs.withColumn(text, F.xxhash64("text")).join(cuts.hint("merge"), text, "left")
        .withColumn(kept, F.when(F.col(cut).isNotNull(), stays))
        .withColumn("lines_removed", F.coalesce(F.size(split) - F.size(kept), F.lit(0)))
        .withColumn("text", F.coalesce(F.array_join(kept, "\n"), "text"))
        .drop(text, cut, kept)
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text cleaned of lines that many sources share."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "lines_removed", "text")
