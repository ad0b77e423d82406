"""Buying the ordered equipment for chosen lesson requirements.

Purchases for one equipment type and studio follow each other: each is capped at its
own lesson's need, given the stock that the earlier ones left.  Needs differ and orders can
be negative, so no running total gives the result.  But what a run of purchases
makes of *any* stock is a short description (:class:`Effect`), so a busy studio's purchases are
cut into runs that are described side by side; the descriptions give each run's
opening stock, and then all runs are worked off at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.operators.ids import dense_rank_from
from kitchen_ledger.plans.stock import KEY, Dataset, opening_stock
from kitchen_ledger.session import written

#: Most purchases in a run.
RUN = 1 << 18
#: More than any stock or need; the need of a purchase that no requirement caps.
UNCAPPED = 1 << 62


def bought(stock: int, need: int, units: int) -> int:
    """The stock after ``units`` arrive for a lesson that needs ``need`` in all."""
    return need if stock > need else min(stock + units, need)


class Effect(NamedTuple):
    """What a run of purchases makes of any opening stock.

    Up to ``limit`` the stock changes by ``shift``.  Beyond it the result is fixed: ``ends[k]``
    for a stock above ``bounds[k]`` and not above the next bound.
    """

    limit: int = UNCAPPED
    shift: int = 0
    bounds: tuple[int, ...] = ()
    ends: tuple[int, ...] = ()

    def on(self, stock: int) -> int:
        return stock + self.shift if stock <= self.limit else self.ends[bisect_left(self.bounds, stock) - 1]

    def then(self, need: int, units: int) -> Effect:
        """The effect with one more purchase at the end."""
        steps = [(bound, bought(end, need, units)) for bound, end in zip(self.bounds, self.ends)]
        limit = need - max(units, 0) - self.shift
        if limit < self.limit:
            steps.insert(0, (limit, need))
        steps = [step for k, step in enumerate(steps) if k == 0 or step[1] != steps[k - 1][1]]
        return Effect(min(limit, self.limit), self.shift + units, tuple(b for b, _ in steps), tuple(e for _, e in steps))


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False, name=None)


def _frames(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while some := list(islice(rows, 10_000)):
        yield pd.DataFrame(some)


def _effects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The effect of each run of purchases, whose rows come together and in order."""

    def each() -> Iterator[tuple]:
        for key, purchases in groupby(_rows(frames), itemgetter(0, 1, 2)):
            effect = Effect()
            for *_, need, units in purchases:
                effect = effect.then(need, units)
            yield (*key, *effect)

    return _frames(each())


def _openings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each run's opening stock, from the first one's and the effects in order."""

    def each() -> Iterator[tuple]:
        for _, runs in groupby(_rows(frames), itemgetter(0, 1)):
            stock = None
            for *key, limit, shift, bounds, ends, opening in runs:
                stock = opening if stock is None else stock
                yield (*key, stock)
                stock = Effect(limit, shift, tuple(bounds.tolist()), tuple(ends.tolist())).on(stock)

    return _frames(each())


def _worked_off(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stock before and after each purchase."""

    def each() -> Iterator[tuple]:
        for _, purchases in groupby(_rows(frames), itemgetter(0, 1, 2)):
            stock = None
            for *_, position, need, units, opening in purchases:
                before = opening if stock is None else stock
                stock = bought(before, need, units)
                yield position, before, stock

    return _frames(each())


def _in_order(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, order)


def running_stock(purchases: DataFrame, run: int = RUN) -> DataFrame:
    """``(position, stock_before, stock_after)`` for purchases made in order of ``position``.

    ``purchases`` has ``equipment_type, place_id, position, need, units, opening`` without nulls,
    ``opening`` being the stock of the type and studio before its first purchase.
    """
    keys = [*KEY, "run"]
    purchases = purchases.withColumn("run", F.floor(F.col("position") / run))
    of_key = "equipment_type long, place_id long, run long"
    effects = _in_order(purchases.select(*keys, "position", "need", "units"), keys, "position").mapInPandas(
        _effects, f"{of_key}, limit long, shift long, bounds array<long>, ends array<long>"
    )
    first = purchases.groupBy(*KEY).agg(F.min("opening").alias("opening"))
    openings = _in_order(effects.join(first, KEY).select(*effects.columns, "opening"), KEY, "run").mapInPandas(
        _openings, f"{of_key}, opening long"
    )
    return _in_order(
        purchases.drop("opening").join(openings, keys).select(*keys, "position", "need", "units", "opening"), keys, "position"
    ).mapInPandas(_worked_off, "position long, stock_before long, stock_after long")


def requirement_requests(ds: Dataset, chosen: DataFrame | None = None) -> DataFrame:
    """Requests to buy for lesson requirements, soonest lesson first, then by ``equipment_id``.

    ``chosen(equipment_type, class_id)`` names the requirements, by default all.  A
    chosen pair that no lesson requires is a request without a need.
    """
    needs = ds["equipment_needs"].select("equipment_id", "equipment_type", "class_id", F.col("amount_of_equipment").cast("long").alias("needed"))
    if chosen is not None:
        needs = chosen.select("equipment_type", "class_id").distinct().join(needs, ["equipment_type", "class_id"], "left")
    dated = needs.join(ds["lessons"].select("class_id", "start_date_time"), "class_id", "left")
    order = [F.asc_nulls_last("start_date_time"), F.asc_nulls_last("equipment_id"), "equipment_type", "class_id"]
    return dense_rank_from(dated, order, "position", F.lit(0)).drop("start_date_time")


def buy_equipment(ds: Dataset, requests: DataFrame, run: int = RUN) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Buy the pending orders of ``requests(position, equipment_type, class_id, needed)``.

    A request takes the orders of its type and lesson at the studio of the lesson's
    course, up to what the lesson needs; more orders than that are dropped.  The change goes
    to every stock row of the type and studio.  A second request for a type and lesson finds no orders
    left.  Orders that no request takes stay pending; copies of a ledger row count once.

    Returns ``(outcomes, stock, pending_orders)``; outcomes keep all columns of ``requests``.
    """
    moves = ds["equipment_moves"].where(F.col("move_kind").isin("stock", "order")).dropDuplicates(["move_id"])
    stock, orders = opening_stock(moves), moves.where(F.col("move_kind") == "order")
    place = (
        ds["lessons"].select("class_id", "course_id").join(ds["courses"].select("course_id", "place_id"), "course_id").drop("course_id")
    )
    opening = stock.groupBy(*KEY).agg(F.min_by("amount_of_equipment", "available_equipment_id").alias("opening"))
    of_lesson = ["equipment_type", "class_id"]
    ordered = orders.groupBy(*of_lesson, "place_id").agg(
        F.sum("amount_of_equipment").alias("units"), F.count(F.lit(1)).alias("orders"), F.lit(True).alias("taken")
    )
    turns = requests.groupBy(*of_lesson).agg(F.min("position").alias("position"))
    found = written(
        requests.join(place, "class_id", "left").join(opening, KEY, "left")
        .join(turns.join(place, "class_id").join(ordered, [*of_lesson, "place_id"]).drop("place_id"), [*of_lesson, "position"], "left"),
        "purchases",
    )
    taken, known = F.col("taken").isNotNull(), F.col("opening").isNotNull()
    need = F.when(taken, F.coalesce("needed", F.lit(UNCAPPED))).otherwise(F.lit(UNCAPPED))
    steps = found.where(known).select(*KEY, "position", need.alias("need"), F.coalesce("units", F.lit(0)).alias("units"), "opening")
    before = F.col("stock_before")
    outcome = (
        F.when(F.col("place_id").isNull(), "no_studio")
        .when(~known, "no_stock")
        .when(~taken, "no_orders")
        .when(F.col("needed").isNull(), "no_need")
        .when(F.col("needed") < before, "surplus")
        .when(F.col("units") > F.col("needed") - before, "capped")
        .otherwise("fits")
    )
    judged = written(
        found.join(running_stock(steps, run), "position", "left")
        .withColumn("outcome", outcome)
        .withColumn("bought", F.coalesce(F.col("stock_after") - before, F.lit(0)))
        .withColumn("orders_removed", F.coalesce("orders", F.lit(0))),
        "purchases",
    )
    change = judged.groupBy(*KEY).agg(F.sum("bought").alias("bought"))
    new_stock = stock.join(change, KEY, "left").withColumn(
        "amount_of_equipment", F.col("amount_of_equipment") + F.coalesce("bought", F.lit(0))
    ).select(*stock.columns)
    gone = judged.where("taken").select(*of_lesson, "place_id")
    pending = orders.join(gone, [*of_lesson, "place_id"], "left_anti").select(*orders.columns)
    outcomes = judged.select(*requests.columns, "place_id", "outcome", "stock_before", "stock_after", "bought", "orders_removed")
    return outcomes, new_stock, pending
