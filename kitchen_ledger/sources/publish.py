"""Publishing tables that must appear together.

Jobs that change several tables never overwrite their inputs.  They write
every table into one new folder and then a ``_published`` manifest listing
the tables; a folder without the manifest is an unfinished publication and
readers ignore it.  A failed run therefore leaves earlier publications
untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchen_ledger.session import new_run_folder
from kitchen_ledger.sources.tables import table_path

MANIFEST = "_published"


def publish_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` into a fresh folder, then its manifest; return the folder."""
    folder = new_run_folder(spark, job)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
    spark.createDataFrame([(name,) for name in tables], "table_name string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/{MANIFEST}")
    return folder


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of a finished publication."""
    names = {r.table_name for r in spark.read.parquet(f"{folder}/{MANIFEST}").collect()}
    if table not in names:
        raise FileNotFoundError(f"{table} is not published in {folder}")
    return spark.read.parquet(table_path(folder, table))
