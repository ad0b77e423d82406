"""Rows that claim unique keys in order: an earlier row keeps its keys, later ones with any of them are refused.

With one key this is the first row of each value.  With several, a refused row leaves its
other keys free for later rows, so each decision may hang on an earlier one.  Only rows
that share a key value with another row take part in the rounds below.  Each round settles all
rows that come first for every key they hold, and those that lose a key to them; the number of
rounds is the length of the longest such chain, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.session import written


def refused_claims(df: DataFrame, turn: str, keys: Sequence[Sequence[str]]) -> DataFrame | None:
    """``turn`` of every row that an earlier loaded row leaves without one of its ``keys``.

    ``turn`` orders the rows and is different on each.  A key with a null in it claims
    nothing.  ``None`` if no two rows share a key.
    """
    if not keys:
        return None
    claims = []
    for number, columns in enumerate(keys):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        value = F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))
        claims.append(F.struct(F.lit(number).alias("key"), F.when(present, value).alias("value")))
    made = df.select(turn, F.inline(F.array(*claims))).where("value is not null")
    key = ["key", "value"]
    # mostly none or few: once stored, they are known to be, and the rows needn't be read again or shuffled for them
    shared = written(made.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key), "claims")
    if shared.isEmpty():
        return None
    undecided = written(made.join(shared, key, "left_semi"), "claims")
    refused = []
    while not undecided.isEmpty():
        first = undecided.groupBy(*key).agg(F.min(turn).alias("first"))
        is_first = undecided.join(first, key).groupBy(turn).agg(F.bool_and(F.col(turn) == F.col("first")).alias("all"))
        winners = written(is_first.where("all").select(turn), "claims")
        held = undecided.join(winners, turn, "left_semi").select(*key)
        losers = undecided.join(held, key, "left_semi").join(winners, turn, "left_anti").select(turn).distinct()
        refused.append(written(losers, "claims"))
        undecided = written(undecided.join(winners.union(refused[-1]), turn, "left_anti"), "claims")
    return reduce(DataFrame.union, refused) if refused else None
