"""Session settings the jobs rely on.

Jobs never pick machine-local scratch space on a cluster: folders they write
(checkpoints, published tables, stream state) live under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``, else the context's checkpoint folder.
    Only on a local master, where every process shares one disk, an unset
    value is replaced by a fresh temporary folder; a cluster session without
    the setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kitchen-ledger-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder, unique to this run, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/kitchen_ledger/{job}-{uuid.uuid4().hex}"


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where a streaming job keeps its state and results for the input at ``source``.

    The same input always has the same folder, so the next run resumes where the
    last one stopped.  A single file that was replaced is a new input.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    name = status.getPath().toString()
    if status.isFile():
        name += f"@{status.getModificationTime()}"
    digest = hashlib.sha256(name.encode()).hexdigest()[:32]
    return f"{checkpoint_root(spark)}/kitchen_ledger/streams/{job}-{digest}"


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder``, from the file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def tune_for_input(
    spark: SparkSession, folder: str, partition_bytes: int = 256 * 1024 * 1024
) -> dict[str, str]:
    """Size scan splits and shuffles to the input under ``folder``.

    Scan splits and adaptive shuffle partitions target ``partition_bytes``;
    the initial shuffle partition count is the input size over that target
    (at least the default parallelism), which adaptive execution then
    coalesces or splits at run time.  Skew-join handling stays on.
    Returns the settings applied.
    """
    size = input_bytes(spark, folder)
    parts = max(spark.sparkContext.defaultParallelism, -(-size // partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint root and read back.

    Cuts the lineage like a checkpoint, but later reads prune columns and push
    filters down, and the rows survive the loss of any executor.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpointed(df):
    """``df`` written under the checkpoint folder, with its lineage cut.

    The rows are cached while the checkpoint is written, so computing and
    saving them take one pass instead of two.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
