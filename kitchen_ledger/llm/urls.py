"""URL filter: host and path rules first, then character language models.

Two Markov models of variable order learn from the URLs that rules accept and
reject.  A character's probability mixes its counts after longer and longer
contexts.  They see all of a URL but its
scheme, which says how a page is fetched and not what it holds.  A URL that
no rule decides is judged by the mean log-likelihood
difference of its characters between the models, against a limit that best
separates rule-decided URLs which the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kitchen_ledger.llm.corpus import spare, table
from kitchen_ledger.session import written

ALLOW, BLOCK = "allow", "block"
#: (host, path, verdict); a rule holds for its host and all subdomains.
RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
#: Longest sequence of characters that is counted: one character and its context.
LONGEST = 4
#: Weight of the shorter context's estimate, in characters.
PRIOR = 2.0
#: One in so many rule-decided URLs sets the limit instead of training the models.
CALIBRATION_PART = 5
#: Mean differences are compared in steps of this size, from -LIMIT_RANGE to LIMIT_RANGE.
LIMIT_STEP, LIMIT_RANGE = 0.01, 10.0

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What the models tell apart besides a-z: digits as one, punctuation of URLs, and the rest as one.
_KNOWN = "a-z0./_-"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without a ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _simplified(url: Column) -> Column:
    """The URL over a small alphabet, with marks for its start and end."""
    address = F.regexp_replace(F.lower(url), "^[a-z][a-z0-9+.-]*://", "")
    plain = F.regexp_replace(F.regexp_replace(address, "[0-9]", "0"), f"[^{_KNOWN}]", "~")
    return F.concat(F.lit("^" * (LONGEST - 1)), plain, F.lit("$"))


def _sequences(rows: DataFrame) -> DataFrame:
    """One row per character of ``chars``: the ``LONGEST`` characters that end there."""
    places = F.sequence(F.lit(1), F.length("chars") - LONGEST + 1)
    return rows.withColumn("place", F.explode(places)).withColumn(
        "seq", F.substring("chars", F.col("place"), F.lit(LONGEST))
    ).drop("chars", "place")


def character_models(urls: DataFrame) -> list[DataFrame]:
    """``(seq, difference)`` for sequences of 1 to ``LONGEST`` characters.

    ``urls`` has ``(chars, accepted)``.  ``difference`` is the last character's
    log-probability in accepted URLs less that in rejected ones.
    """
    n = F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")
    longest = written(_sequences(urls).groupBy("seq").agg(*n), "urls")
    models, shorter = [], None
    for size in range(1, LONGEST + 1):
        counts = longest.groupBy(F.right("seq", F.lit(size)).alias("seq")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = F.left("seq", F.lit(size - 1))
        totals = counts.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        rows = counts.withColumn("context", context).join(totals, "context")
        if shorter is None:
            rows = rows.withColumns({"low_a": F.lit(1 / 64), "low_r": F.lit(1 / 64)})
        else:
            rows = rows.withColumn("end", F.right("seq", F.lit(size - 1))).join(
                shorter.select(F.col("seq").alias("end"), F.col("p_a").alias("low_a"), F.col("p_r").alias("low_r")), "end"
            )
        p = {f"p_{k}": (F.col(k) + PRIOR * F.col(f"low_{k}")) / (F.col(f"all_{k}") + PRIOR) for k in "ar"}
        shorter = written(rows.withColumns(p).select("seq", "p_a", "p_r"), "urls")
        models.append(shorter.select("seq", (F.ln("p_a") - F.ln("p_r")).alias("difference")))
    return models


def likelihood_difference(urls: DataFrame, models: list[DataFrame]) -> DataFrame:
    """``(chars, score)`` of each distinct ``chars``: its mean difference, by the longest known sequences."""
    rows = _sequences(urls.select("chars").distinct().withColumn("url", F.col("chars")))
    values = []
    for size, model in reversed(list(enumerate(models, 1))):
        # at most 34^LONGEST sequences exist over the simplified alphabet, whatever the input
        known = F.broadcast(model.select(F.col("seq").alias(f"seq_{size}"), F.col("difference").alias(f"d_{size}")))
        rows = rows.join(known, F.right("seq", F.lit(size)) == F.col(f"seq_{size}"), "left").drop(f"seq_{size}")
        values.append(f"d_{size}")
    return rows.groupBy(F.col("url").alias("chars")).agg(F.avg(F.coalesce(*values, F.lit(0.0))).alias("score"))


def best_limit(scored: DataFrame) -> float:
    """Score from which URLs are accepted so that both kinds of ``scored(score, accepted)`` are told apart best."""
    step = F.round(F.greatest(F.lit(-LIMIT_RANGE), F.least(F.lit(LIMIT_RANGE), "score")) / LIMIT_STEP).cast("int")
    steps = scored.groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")
    )
    # at most 2 * LIMIT_RANGE / LIMIT_STEP + 1 rows from here on
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    right = F.try_divide(F.coalesce(F.sum("r").over(before), F.lit(0)), F.sum("r").over(every)) - F.try_divide(
        F.coalesce(F.sum("a").over(before), F.lit(0)), F.sum("a").over(every)
    )
    best = steps.select("step", right.alias("right")).agg(F.max_by("step", F.struct("right", -F.abs("step")))).first()[0]
    return ((best or 0) - 0.5) * LIMIT_STEP


def judged(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score`` from ``url``.

    ``score`` is null where a rule decides.  A null or empty URL gives
    the models nothing to object to and is allowed.  Without both accepted and
    rejected examples scores are compared with 0.  Columns with the names of
    results are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    found, chars = spare(pages, "found", "chars")
    host, path = host_and_path(F.col("url"))
    rows = pages.withColumns({"host": host, "path": path}).withColumn(found, matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn(chars, _simplified(F.coalesce("url", F.lit(""))))
    distinct = written(
        rows.select(F.col(chars).alias("chars"), (F.col(f"{found}.verdict") == ALLOW).alias("accepted")).distinct(), "urls"
    )
    labelled = distinct.where("accepted is not null")
    held_out = F.pmod(F.xxhash64("chars"), F.lit(CALIBRATION_PART)) == 0
    models = character_models(labelled.where(~held_out))
    scores = written(likelihood_difference(distinct.where(F.col("accepted").isNull() | held_out), models), "urls")
    limit = best_limit(scores.join(labelled.where(held_out), "chars"))
    empty = F.coalesce("url", F.lit("")) == ""
    by_model = F.when(empty | (F.col("score") >= limit), F.lit(ALLOW)).otherwise(F.lit(BLOCK))
    return (
        rows.join(scores.withColumnRenamed("chars", chars), chars, "left")
        .withColumn("rule", F.col(f"{found}.rule"))
        .withColumn("verdict", F.coalesce(F.col(f"{found}.verdict"), by_model))
        .withColumn("score", F.when(F.col("rule").isNull(), F.col("score")))
        .drop(found, chars)
    )


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged(table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
