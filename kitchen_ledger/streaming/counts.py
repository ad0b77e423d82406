"""Streaming counts: enrolments per course and ingredient spend per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchen_ledger.streaming.sinks import change_writer, read_latest
from kitchen_ledger.streaming.sources import read_stream, run_to_end

ENROLMENT_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("enrolments", T.LongType()),
        T.StructField("learners", T.LongType()),
    ]
)


def _run_update(df: DataFrame, root: str, checkpoint: str, keys: list[str]) -> None:
    schema = T.StructType([f for f in df.schema.fields])
    q = (
        df.writeStream.outputMode("update")
        .foreachBatch(change_writer(root, keys, schema))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def stream_enrolment_counts(
    spark: SparkSession, path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Running enrolments and distinct learners per course.

    Two queries share the source: a count per course, and a count per course
    after dropping repeated (course, learner) pairs.  Both keep their state
    in the state store and publish changed courses after each batch.
    """
    rows = read_stream(spark, path, "enrolments", max_files).select("course_id", "client_id")
    _run_update(
        rows.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrolments")),
        f"{work}/enrolments",
        f"{work}/checkpoints/enrolments",
        ["course_id"],
    )
    _run_update(
        rows.dropDuplicates(["course_id", "client_id"])
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("learners")),
        f"{work}/learners",
        f"{work}/checkpoints/learners",
        ["course_id"],
    )
    enrol = read_latest(spark, f"{work}/enrolments", ["course_id"], ENROLMENT_SCHEMA[:2])
    learners = read_latest(
        spark,
        f"{work}/learners",
        ["course_id"],
        T.StructType([ENROLMENT_SCHEMA["course_id"], ENROLMENT_SCHEMA["learners"]]),
    )
    return enrol.join(learners, "course_id").select(*ENROLMENT_SCHEMA.fieldNames())


SPEND_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("orders", T.LongType()),
        T.StructField("spend", T.DecimalType(38, 2)),
    ]
)


def stream_ingredient_spend_hourly(
    spark: SparkSession, path: str, work: str, max_files: int | None = None
) -> DataFrame:
    """Orders and spend per hour of ``order_time``, in any arrival order.

    With no bound on how late an order may arrive, every hour keeps its
    state; an hour is republished whenever an order for it arrives.
    """
    orders = read_stream(spark, path, "ingredient_orders", max_files).where(
        F.col("order_time").isNotNull()
    )
    hourly = orders.groupBy(F.expr(
        # zone-free, unlike date_trunc
        "make_timestamp_ntz(year(order_time), month(order_time), day(order_time), hour(order_time), 0, 0)"
    ).alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(
            F.col("product_quantity") * F.col("average_purchase_price") + F.col("cost_of_delivery")
        )
        .cast("decimal(38,2)")
        .alias("spend"),
    )
    root = f"{work}/spend"
    _run_update(hourly, root, f"{work}/checkpoints/spend", ["window_start"])
    return read_latest(spark, root, ["window_start"], SPEND_SCHEMA)
