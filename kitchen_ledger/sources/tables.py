"""Typed access to the school's Parquet tables.

A dataset is a plain ``dict`` from table name to a lazy DataFrame.  Reads
always pass the declared schema, so a file with a drifted type fails loudly
instead of being coerced, and Catalyst can prune columns and push filters into
the Parquet scan of each table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kitchen_ledger.schema import ALL_SCHEMAS, TABLE_NAMES

TABLES = TABLE_NAMES


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[table]).parquet(table_path(folder, table))


def load_dataset(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables (all twelve by default)."""
    names = TABLE_NAMES if tables is None else tuple(tables)
    return {name: read_table(spark, folder, name) for name in names}


def write_dataset(ds: dict[str, DataFrame], folder: str) -> None:
    """Write every table of ``ds`` as ``<folder>/<table>.parquet``."""
    for name, df in ds.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
