"""Equipment stock maintenance: receipts and the fulfilment of orders.

Stock lives in the ledger's ``stock`` rows, one or more per (equipment type,
studio).  Receipts add to it; pending ``order`` rows for a lesson move into
it when the lesson's requirement asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.operators.scan import running, seq_bucket
from kitchen_ledger.session import checkpointed

Dataset = dict[str, DataFrame]

KEY = ["equipment_type", "place_id"]
STOCK_COLUMNS = ["available_equipment_id", "equipment_type", "place_id", "amount_of_equipment"]


def opening_stock(moves: DataFrame) -> DataFrame:
    return moves.where(F.col("move_kind") == "stock").select(
        F.col("move_id").alias("available_equipment_id"),
        *KEY,
        F.col("amount_of_equipment").cast("bigint").alias("amount_of_equipment"),
    )


def receipts(moves: DataFrame) -> DataFrame:
    """Receipt rows, one per ``move_id`` (replays dropped)."""
    return (
        moves.where(F.col("move_kind") == "receipt")
        .select("move_id", *KEY, "amount_of_equipment")
        .dropDuplicates(["move_id"])
    )


def merge_stock_receipts(ds: Dataset) -> DataFrame:
    """Additive upsert of all receipts, as one batch, into opening stock.

    Every opening row of a key gets the key's full receipt total; a key
    with receipts and no opening row becomes one row whose id is its
    greatest receipt ``move_id``.
    """
    moves = ds["equipment_moves"]
    stock = opening_stock(moves)
    got = receipts(moves).groupBy(*KEY).agg(
        F.sum("amount_of_equipment").alias("received"), F.max("move_id").alias("last_id")
    )
    kept = stock.join(got, KEY, "left").select(
        "available_equipment_id",
        *KEY,
        (F.col("amount_of_equipment") + F.coalesce(F.col("received"), F.lit(0))).alias(
            "amount_of_equipment"
        ),
    )
    new = got.join(stock.select(*KEY), KEY, "left_anti").select(
        F.col("last_id").alias("available_equipment_id"),
        *KEY,
        F.col("received").cast("bigint").alias("amount_of_equipment"),
    )
    return kept.unionByName(new)


def fulfil_orders(ds: Dataset) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move pending orders into stock, capped at each lesson's need.

    Requests are the distinct (type, lesson) pairs of order rows, in order
    of their lowest ``move_id``.  A request finds its studio through the
    lesson's course, the need ``n`` of its type, the stock ``a`` of (type,
    studio) and the total ``q`` of its orders at that studio.  Requests on
    one (type, studio) interact: ``x[i] = min(x[i-1] + q[i], n)`` (and
    ``n`` when the stock already exceeds it), which is evaluated for all
    requests at once as ``x[i] = S[i] + min(x0, min over j <= i of (n -
    S[j]))`` with ``S`` the running sum of ``q``, using skew-safe running
    scans rather than a serial loop.

    Returns ``(outcomes, stock, pending_orders)``.
    """
    moves = ds["equipment_moves"]
    orders = moves.where(F.col("move_kind") == "order")
    requests = orders.groupBy("equipment_type", "class_id").agg(F.min("move_id").alias("req_order"))
    lesson_studio = (
        ds["lessons"]
        .select("class_id", "course_id")
        .join(ds["courses"].select("course_id", "place_id"), "course_id")
        .join(ds["studios"].select("place_id"), "place_id")
        .select("class_id", "place_id")
    )
    need = ds["equipment_needs"].groupBy("equipment_type").agg(
        F.min_by("amount_of_equipment", "equipment_id").cast("bigint").alias("n")
    )
    stock = opening_stock(moves)
    first_stock = stock.groupBy(*KEY).agg(
        F.min_by("amount_of_equipment", "available_equipment_id").alias("a0")
    )
    matched = orders.groupBy("equipment_type", "class_id", "place_id").agg(
        F.sum("amount_of_equipment").cast("bigint").alias("q")
    )
    # Three outputs are derived from the judged requests; checkpointing them
    # once keeps each output from recomputing the whole plan.
    req = (
        requests.join(lesson_studio, "class_id", "left")
        .join(need, "equipment_type", "left")
        .join(first_stock, KEY, "left")
        .join(matched, ["equipment_type", "class_id", "place_id"], "left")
    )
    req = checkpointed(req)
    placed = F.col("place_id").isNotNull()
    has_stock = F.col("a0").isNotNull()
    eff = placed & has_stock & F.col("q").isNotNull()
    seq_rows = req.where(placed & has_stock).withColumn("eff", eff).withColumn(
        "q0", F.when(F.col("eff"), F.col("q")).otherwise(F.lit(0).cast("bigint"))
    )
    firsts = (
        seq_rows.where("eff")
        .groupBy(*KEY)
        .agg(F.min_by("q", "req_order").alias("q_first"))
    )
    seq_rows = seq_rows.join(firsts, KEY, "left")
    bucket = seq_bucket(F.col("req_order"))
    seq_rows = running(seq_rows, KEY, ["req_order"], bucket, {"s": ("sum", "q0")})
    seq_rows = seq_rows.withColumn(
        "room", F.when(F.col("eff") & F.col("n").isNotNull(), F.col("n") - F.col("s"))
    ).withColumn("eff_n", F.when(F.col("eff"), F.lit(1)).otherwise(F.lit(0)))
    seq_rows = running(
        seq_rows,
        KEY,
        ["req_order"],
        bucket,
        {
            "m": ("min", "room"),
            "effs": ("sum", "eff_n"),
            "m_before": ("min", "room", False),
        },
    )
    a0, n, q, s = F.col("a0"), F.col("n"), F.col("q"), F.col("s")
    x0 = F.when(n.isNull() | (a0 <= n), a0).otherwise(n - F.col("q_first"))
    s_before = s - F.col("q0")
    effs_before = F.col("effs") - F.col("eff_n")
    x_before = (
        F.when(effs_before == 0, a0)
        .when(n.isNull(), a0 + s_before)
        .otherwise(s_before + F.least(x0, F.col("m_before")))
    )
    x_after = F.when(n.isNull(), a0 + s).otherwise(s + F.least(x0, F.col("m")))
    seq_rows = checkpointed(
        seq_rows.withColumn("x_before", x_before).withColumn("x_after", F.when(F.col("eff"), x_after))
    )
    outcome = (
        F.when(~F.col("eff"), F.lit("no_orders"))
        .when(n.isNull(), F.lit("no_need"))
        .when(n < F.col("x_before"), F.lit("surplus"))
        .when(q > n - F.col("x_before"), F.lit("capped"))
        .otherwise(F.lit("fits"))
    )
    judged = seq_rows.select(
        "equipment_type",
        "class_id",
        outcome.alias("outcome"),
        F.col("x_before").alias("stock_before"),
        F.col("x_after").alias("stock_after"),
        F.when(F.col("eff"), q).otherwise(F.lit(0).cast("bigint")).alias("consumed"),
    )
    unjudged = req.where(~(placed & has_stock)).select(
        "equipment_type",
        "class_id",
        F.when(~placed, F.lit("no_studio")).otherwise(F.lit("no_stock")).alias("outcome"),
        F.lit(None).cast("bigint").alias("stock_before"),
        F.lit(None).cast("bigint").alias("stock_after"),
        F.when(placed, F.coalesce(q, F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("consumed"),
    )
    outcomes = judged.unionByName(unjudged)

    final = (
        seq_rows.where("eff")
        .groupBy(*KEY)
        .agg((F.max_by("x_after", "req_order") - F.min("a0")).alias("change"))
    )
    # every stock row of a key changes by the same amount
    new_stock = stock.join(final, KEY, "left").select(
        "available_equipment_id",
        *KEY,
        (F.col("amount_of_equipment") + F.coalesce(F.col("change"), F.lit(0))).alias("amount_of_equipment"),
    )
    consumed_keys = req.where(placed & F.col("q").isNotNull()).select(
        "equipment_type", "class_id", "place_id"
    )
    pending = orders.join(consumed_keys, ["equipment_type", "class_id", "place_id"], "left_anti")
    return outcomes, new_stock, pending
