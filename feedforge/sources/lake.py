"""Several tables that change together.

A lake is a folder of named tables, each made of folders of Parquet files.
A change first writes its rows to new folders, then replaces the lake's small
list of folders as a whole.  That one step publishes the change in all its
tables at once: a reader sees the lake before it or after it, and a job that
stops earlier leaves only folders that nothing names.

One job at a time may change a lake.  Tables that exist already can be taken
in where they lie, by publishing their paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from feedforge.sources.snapshots import new_folder, read_current, replace_dataset

LISTED = "_tables"
FOLDERS = StructType([StructField("name", StringType()), StructField("folder", StringType())])


def lake_folders(spark: SparkSession, lake: str) -> dict[str, list[str]]:
    """The published folders of every table."""
    tables: dict[str, list[str]] = {}
    for row in read_current(spark, f"{lake}/{LISTED}", FOLDERS).toLocalIterator():
        tables.setdefault(row["name"], []).append(row["folder"])
    return tables


def publish(spark: SparkSession, lake: str, tables: dict[str, list[str]]) -> None:
    """Let the named tables consist of the given folders from now on; other tables stay."""
    rows = [(name, folder) for name, folders in (lake_folders(spark, lake) | tables).items()
            for folder in folders]
    replace_dataset(spark.createDataFrame(rows, FOLDERS).coalesce(1), f"{lake}/{LISTED}")


def write_folder(df: DataFrame, lake: str, name: str) -> str:
    """Write rows to a new folder for the table ``name``, not yet published."""
    path = new_folder(f"{lake}/{name}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """The rows in all of ``folders``; those that were replaced or appended to are read as they are now."""
    parts = [read_current(spark, folder, schema) for folder in folders]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def read_lake(spark: SparkSession, lake: str, name: str, schema: StructType) -> DataFrame:
    """A table of the lake as last published; empty when it has no folders."""
    return read_folders(spark, lake_folders(spark, lake).get(name, []), schema)
