"""Studio stock kept current as equipment receipts stream in.

One row per (equipment type, studio) holds the received total, the first receipt and
the last one taken.  Receipts arrive in ``move_id`` order, so one that isn't above the
last is a replay.  After each batch the stock rows of every changed key are
published: each opening row of the key with its amount plus the received total, or, for
a key without opening stock, one row keyed by its first receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.plans.stock import KEY, opening_stock, receipts
from kitchen_ledger.streaming.sinks import read_latest, row_schema, write_changes
from kitchen_ledger.streaming.sources import read_stream, run_to_end

STOCK_SCHEMA = row_schema(
    "available_equipment_id long, equipment_type long, place_id long, amount_of_equipment long"
)
_RECEIVED_SCHEMA = row_schema(
    "equipment_type long, place_id long, received long, first_id long, last_id long"
)


def _publish(opening: DataFrame, root: str):
    received_root, stock_root = f"{root}/received", f"{root}/stock"

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = read_latest(batch.sparkSession, received_root, KEY, _RECEIVED_SCHEMA, batch_id)
        new = (
            receipts(batch).join(stored, KEY, "left")
            .where(F.col("last_id").isNull() | (F.col("move_id") > F.col("last_id")))
            .groupBy(*KEY)
            .agg(
                (F.sum("amount_of_equipment") + F.coalesce(F.first("received"), F.lit(0))).alias("received"),
                F.coalesce(F.first("first_id"), F.min("move_id")).alias("first_id"),
                F.max("move_id").alias("last_id"),
            )
            .persist()
        )
        kept = opening.join(new, KEY).select(
            "available_equipment_id", *KEY, (F.col("amount_of_equipment") + F.col("received")).alias("amount_of_equipment")
        )
        created = new.join(opening.select(*KEY).distinct(), KEY, "left_anti").select(
            F.col("first_id").alias("available_equipment_id"), *KEY, F.col("received").alias("amount_of_equipment")
        )
        write_changes(new, received_root, batch_id, KEY, _RECEIVED_SCHEMA)
        write_changes(kept.unionByName(created), stock_root, batch_id, KEY, STOCK_SCHEMA)
        new.unpersist()

    return apply


def stream_stock_levels(
    spark: SparkSession,
    moves_path: str,
    moves: DataFrame,
    work: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stock rows after all receipts streamed from ``moves_path``.

    ``moves`` is the ledger as a table, for the opening stock rows.
    """
    opening = opening_stock(moves)
    root = f"{work}/stock_levels"
    query = (
        read_stream(spark, moves_path, "equipment_moves", max_files)
        .writeStream.foreachBatch(_publish(opening, root))
        .option("checkpointLocation", f"{work}/checkpoints/stock_levels")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    changed = read_latest(spark, f"{root}/stock", KEY, STOCK_SCHEMA)
    untouched = opening.join(changed.select(*KEY).distinct(), KEY, "left_anti")
    return untouched.unionByName(changed).select(*STOCK_SCHEMA.fieldNames())
