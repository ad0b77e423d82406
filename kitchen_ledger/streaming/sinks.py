"""A keyed change log written from ``foreachBatch``.

Each micro-batch writes its changed rows, tagged with the batch id, into
its own ``batch_id=<n>`` folder and then a commit marker.  A rerun of the
same batch after a failure overwrites the same folder, so replays are
harmless.  Readers take, per key, the rows of the latest committed batch
that touched the key; a ``_deleted`` flag marks keys that left the table.
Each batch costs only its own changes, never a rewrite of the table.

Every ``COMPACT_EVERY`` batches the current rows are also written as a
snapshot; readers start from the newest snapshot and apply only the batches
after it, so reading does not grow with the length of the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETED = "_deleted"
_TYPES = {
    "int": T.IntegerType(), "long": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType(),
    "date": T.DateType(), "timestamp": T.TimestampNTZType(),
}


def row_schema(columns: str) -> T.StructType:
    """The schema for ``"<name> <type>, ..."``, which needs no session."""
    fields = [column.split() for column in columns.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


COMPACT_EVERY = 50


def write_changes(
    df: DataFrame,
    root: str,
    batch_id: int,
    keys: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> None:
    """Write one batch of changes under ``root`` and commit it.

    With ``keys`` and ``schema`` given, every ``COMPACT_EVERY``-th batch
    also writes a snapshot of the current rows.
    """
    if DELETED not in df.columns:
        df = df.withColumn(DELETED, F.lit(False))
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    df.sparkSession.createDataFrame([(batch_id,)], "committed bigint").write.mode(
        "overwrite"
    ).parquet(f"{root}/_commits/c{batch_id}")
    if keys is not None and schema is not None and batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        snapshot = read_latest(df.sparkSession, root, keys, schema, batch_id + 1)
        snapshot.write.mode("overwrite").parquet(f"{root}/_snapshots/s{batch_id}/rows")
        df.sparkSession.createDataFrame([(batch_id,)], "committed bigint").write.mode(
            "overwrite"
        ).parquet(f"{root}/_snapshots/s{batch_id}/done")


def change_writer(
    root: str, keys: Sequence[str] | None = None, schema: T.StructType | None = None
) -> Callable[[DataFrame, int], None]:
    return lambda df, batch_id: write_changes(df, root, batch_id, keys, schema)


def _committed(spark: SparkSession, root: str, markers: str = "_commits") -> list[int]:
    try:
        if markers == "_commits":
            commits = (
                spark.read.schema("committed bigint")
                .option("recursiveFileLookup", True)
                .parquet(f"{root}/_commits")
            )
        else:
            commits = spark.read.schema("committed bigint").parquet(f"{root}/_snapshots/*/done")
        return [r.committed for r in commits.collect()]
    except Exception as err:  # no batch committed yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return []
        raise


def last_commit(spark: SparkSession, root: str) -> int | None:
    """The latest batch committed under ``root``."""
    return max(_committed(spark, root), default=None)


def read_latest(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    schema: T.StructType,
    before: int | None = None,
) -> DataFrame:
    """The current rows: per key, the rows of the latest batch touching it.

    Keys whose latest rows carry ``_deleted`` are left out.  ``schema``
    lists the value columns (keys included) returned.  With ``before`` only
    batches under that id count: a batch that carries state forward passes its
    own id, so that running it again after a crash starts from the same rows.
    """
    done = [b for b in _committed(spark, root) if before is None or b < before]
    if not done:
        return spark.createDataFrame([], schema)
    # the newest batch's own snapshot may be the one that is being written again
    snapshots = [
        s for s in _committed(spark, root, "_snapshots") if s in done and (before is None or s < before - 1)
    ]
    start = max(snapshots) if snapshots else None
    stored = T.StructType(
        [*schema.fields, T.StructField(DELETED, T.BooleanType()), T.StructField("batch_id", T.LongType())]
    )
    later = [b for b in done if start is None or b > start]
    log = spark.read.schema(stored).parquet(root).where(F.col("batch_id").isin(later))
    if start is not None:
        base = spark.read.schema(schema).parquet(f"{root}/_snapshots/s{start}/rows").select(
            *schema.fieldNames(), F.lit(False).alias(DELETED), F.lit(start).cast("bigint").alias("batch_id")
        )
        log = base.unionByName(log)
    last = log.groupBy(*keys).agg(F.max("batch_id").alias("__last"))
    return (
        log.join(last, list(keys))
        .where((F.col("batch_id") == F.col("__last")) & ~F.col(DELETED))
        .select(*schema.fieldNames())
    )
