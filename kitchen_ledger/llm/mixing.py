"""Mixing sources to target weights by Pareto order sampling.

Every source gets a word target.  Inside a source each document has an
expected number of copies, in proportion to how much its length class is
preferred.  The whole part of that number is certain; the fractional part is
its inclusion probability for one more copy.  Documents are ranked by random
odds divided by inclusion odds, and the source takes them in that order up to
a fixed number of words.

The cut in the ranking is found from a histogram of words per source and rank
range and the documents of one such range, so no source is ever sorted whole
and texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import spare, table, word_count
from kitchen_ledger.operators.ids import dense_rank_from
from kitchen_ledger.session import written

#: From how many words on a document is in each length class, and how many
#: copies it gets for one of a document in the lowest class.
LENGTH_CLASSES = ((1000, 3), (100, 2), (0, 1))
#: Rank ranges of the histogram in which a source's cut is looked up.
RANGES = 4096


def _source_key(source: Column) -> Column:
    """Never null; sorts by code point with a null source last."""
    return F.coalesce(F.concat(F.lit("a"), source.cast("string")), F.lit("b"))


def source_targets(
    sources: DataFrame, weights: Sequence[int], share: float, most: float
) -> DataFrame:
    """Add ``target`` to ``sources(key, source_size)``.

    Sources in key order weigh ``weights``, repeating, and share ``share``
    times all words.  A target stops at ``most`` times its source's size and
    the excess is shared out again by weight until no target is above that.
    """
    place = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weighed = written(
        dense_rank_from(sources, ["key"], "place", F.lit(0)).withColumn(
            "weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)
        ),
        "mix",
    )
    top = F.col("source_size") * F.lit(float(most))
    unit, full = 0.0, -1
    while True:
        held = F.col("weight") * F.lit(unit) >= top
        words, full_size, free, n = weighed.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(held, F.col("source_size"))), F.lit(0)),
            F.sum(F.when(~held, F.col("weight"))),
            F.count_if(held),
        ).first()
        if n == full or not free:
            break
        unit, full = (share * words - most * full_size) / free, n
    target = F.least(top, F.col("weight") * F.lit(unit)) if free else top
    return weighed.withColumn("target", target).select("key", "source_size", "target")


def _expected_copies(classes: DataFrame, most: float) -> DataFrame:
    """``whole`` copies and inclusion probability ``p`` of each source's length classes.

    ``classes`` has ``(key, liking, words, target)``.  Copies are ``liking``
    times one factor per source, at most ``most``, and add up to the target.
    """
    higher = Window.partitionBy("key").orderBy(F.desc("liking")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("key").orderBy(F.desc("liking")).rowsBetween(0, Window.unboundedFollowing)
    held = F.coalesce(F.sum("words").over(higher), F.lit(0)) * F.lit(float(most))
    factor = F.try_divide(F.col("target") - held, F.sum(F.col("liking") * F.col("words")).over(rest))
    # the highest class that stays below the limit sets the factor
    fits = F.when(F.col("factor") * F.col("liking") < most, F.struct("liking", "factor"))
    copies = F.least(F.lit(float(most)), F.coalesce(F.col("fit.factor") * F.col("liking"), F.lit(float(most))))
    return (
        classes.withColumn("factor", factor)
        .withColumn("fit", F.max(fits).over(Window.partitionBy("key")))
        .withColumn("copies", F.greatest(copies, F.lit(0.0)))
        .withColumn("whole", F.floor(F.col("copies") + 1e-9).cast("int"))
        .withColumn("p", F.greatest(F.col("copies") - F.col("whole"), F.lit(0.0)))
        .select("key", "liking", "whole", "p", "words", "target")
    )


def _rank(chance: Column, p: Column) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; null if there is nothing to draw."""
    odds = (chance / (1 - chance)) * ((1 - p) / p)
    return F.when(p > 0, odds / (1 + odds))


def mix(
    docs: DataFrame,
    size: str,
    identity: Sequence[str],
    source: str = "source",
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``copies``, ``source_size`` and ``target`` added (replaced if present).

    ``size`` names the column of document sizes, ``identity`` the columns that
    seed a document's draw, so reruns agree.  ``copies`` runs from 0 to
    ``most``.  A source's words come as near to its target as whole documents
    in rank order allow, plus one document that fills the gap best.  Documents
    without a source form a source of their own; documents of size 0 are
    taken like others and add nothing; rows equal in ``identity`` share one
    draw; an empty table gives an empty result.
    """
    docs = docs.drop("copies", "source_size", "target")
    key, liking, chance, whole, p, cut, filler, rank = spare(
        docs, "key", "liking", "chance", "whole", "p", "cut", "filler", "rank"
    )
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    liked = F.lit(0)
    for least, times in reversed(LENGTH_CLASSES):
        liked = F.when(words >= least, F.lit(times)).otherwise(liked)
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    drawn = {key: _source_key(F.col(source)), liking: liked, chance: (bits + 0.5) / float(1 << 53)}
    marked = docs.withColumns(drawn)

    thin = written(
        marked.select(
            F.col(key).alias("key"), F.col(liking).alias("liking"), F.col(chance).alias("chance"), words.alias("size")
        ),
        "mix",
    )
    classes = written(thin.groupBy("key", "liking").agg(F.sum("size").alias("words")), "mix")
    targets = source_targets(classes.groupBy("key").agg(F.sum("words").alias("source_size")), weights, share, most)
    targets = written(targets, "mix")
    plan = written(_expected_copies(classes.join(targets, "key"), most), "mix")

    ranked = thin.join(plan.select("key", "liking", "p"), ["key", "liking"]).select(
        "key", "size", _rank(F.col("chance"), F.col("p")).alias("rank")
    ).where("rank is not null")
    part = F.floor(F.col("rank") * RANGES).cast("int")
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    to_draw = plan.groupBy("key").agg(
        F.greatest(F.first("target") - F.sum(F.col("whole") * F.col("words")), F.lit(0.0)).alias("to_draw")
    )
    at = (
        ranked.groupBy("key", part.alias("part")).agg(F.sum("size").alias("here"))
        .withColumn("done", F.coalesce(F.sum("here").over(before), F.lit(0)))
        .join(to_draw, "key")
        .where(F.col("done") <= F.col("to_draw"))
        .groupBy("key")
        .agg(F.max_by(F.struct("part", "done", "to_draw"), "part").alias("at"))
        .select("key", "at.*")
    )
    at = written(at, "mix")
    running = F.col("done") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    cuts = (
        ranked.withColumn("part", part).join(at, ["key", "part"])
        .withColumn("running", running)
        .where(F.col("running") <= F.col("to_draw"))
        .groupBy("key").agg(F.max("rank").alias("last"), F.max("running").alias("running"))
    )
    cuts = written(
        at.join(cuts, "key", "left").select(
            "key",
            F.coalesce("last", F.col("part") / float(RANGES) - 1e-18).alias("cut"),
            (F.col("to_draw") - F.coalesce("running", "done")).alias("gap"),
        ),
        "mix",
    )
    off = F.abs(F.col("size") - F.col("gap"))
    fill = (
        ranked.join(cuts, "key").where((F.col("rank") > F.col("cut")) & (off < F.col("gap")))
        .groupBy("key").agg(F.min(F.struct(off.alias("off"), "rank")).alias("best"))
        .select("key", F.col("best.rank").alias("filler"))
    )
    by_class = written(
        plan.select("key", "liking", "whole", "p")
        .join(cuts.select("key", "cut"), "key", "left")
        .join(fill, "key", "left")
        .join(targets.select("key", "source_size", F.col("target").alias("goal")), "key")
        .select(
            F.col("key").alias(key), F.col("liking").alias(liking), F.col("whole").alias(whole), F.col("p").alias(p),
            F.col("cut").alias(cut), F.col("filler").alias(filler), "source_size", F.col("goal").alias("target"),
        ),
        "mix",
    )
    taken = (F.col(rank) <= F.col(cut)) | F.coalesce(F.col(rank) == F.col(filler), F.lit(False))
    return (
        marked.join(by_class, [key, liking])
        .withColumn(rank, _rank(F.col(chance), F.col(p)))
        .withColumn("copies", F.col(whole) + F.coalesce(taken, F.lit(False)).cast("int"))
        .drop(key, liking, chance, whole, p, cut, filler, rank)
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``documents`` as often as the mix takes them."""
    # a generated column is computed once, a plain expression again wherever the plan uses it
    size = F.explode(F.array(word_count(F.col("text"))))
    rows = docs.select(F.struct("*").alias("row"), "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("id"))
    mixed = mix(rows, "size", ["id"]).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the standard mix of all sources takes."""
    sized = written(
        table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix"
    )
    return mix(sized, "size", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
