"""Streaming reads of the school's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchen_ledger.schema import SCHEMAS

#: Most files in a micro-batch, so that a long backlog is worked off in parts.
FILES_PER_BATCH = 256


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream new Parquet files of ``table`` arriving under ``path``.

    ``path`` is normally a folder that receives files; a table stored as a
    single file is streamed from its folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH
    )
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
