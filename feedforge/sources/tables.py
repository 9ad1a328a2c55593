"""Reading stored tables with declared schemas.

A missing path is an empty table with the same columns; any other failure
(unreadable or corrupt files) raises, so a broken read is never mistaken
for "no data".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedforge.schemas import LANDING, TABLES
from feedforge.sources.snapshots import read_current


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` with ``schema``; empty when the path is absent.

    Reading a folder written by a streaming file sink goes through the sink's
    commit log, so files the writer never committed are not read.  A table
    that was replaced as a whole is read from its newest version and the files
    appended since.
    """
    return read_current(spark, path, schema)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the stored tables under ``root`` (``<root>/<name>.parquet``)."""
    return read_parquet(spark, table_path(root, name), TABLES[name])


def landing_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every landed row of a landing folder, repeated rows kept."""
    return read_parquet(spark, path, LANDING)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A file stream watches a folder; a table stored as a single file is
    watched through a glob pattern that matches only that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
