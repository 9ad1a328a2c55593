"""Datasets replaced as a whole, while others may go on appending to them.

A load writes ``<target>/v<time>-<id>/`` and becomes visible only when the
write commits (Spark writes ``_SUCCESS`` last).  Readers take the newest
committed version, so they see the old content or the new, never a mix, and
a failed load leaves the old version current.  Earlier versions stay on
disk for readers that are still using them.

Appends, batch or streaming, write files directly into ``<target>``.  A load
records which of those files it replaces; the others, such as rows landed
during or after a compaction, are read beside the newest version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REPLACED = "_replaced"


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed only because its path does not exist."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none when it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    fs, hpath, jvm = _fs(spark, target)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def appended_files(spark: SparkSession, target: str) -> list[str]:
    """Names of the files that appends committed directly into ``target``.

    In a folder written by a stream these are the files in the stream's own
    commit log.
    """
    try:
        files = spark.read.schema("name STRING").parquet(target).inputFiles()
    except AnalysisException as err:
        if is_missing(err):
            return []
        raise
    return sorted(f.rsplit("/", 1)[1] for f in files)


def new_folder(parent: str, prefix: str = "") -> str:
    """A path under ``parent`` that nothing has used; later ones sort last."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{parent.rstrip('/')}/{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def replace_dataset(df: DataFrame, target: str, max_records_per_file: int | None = None,
                    replaces: list[str] | None = None) -> str:
    """Load ``df`` as the new content of ``target``; returns the version path.

    ``replaces`` names the appended files whose rows ``df`` holds or leaves
    out on purpose, as :func:`appended_files` gave them when ``df`` was read.
    By default it is every file there now, for loads that start afresh.
    """
    spark = df.sparkSession
    replaced = appended_files(spark, target) if replaces is None else replaces
    path = new_folder(target, "v")
    if replaced:
        version = path.rsplit("/", 1)[1]
        (spark.createDataFrame([(name,) for name in replaced], "name STRING").coalesce(1)
         .write.text(f"{target.rstrip('/')}/{REPLACED}/{version}"))
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)
    return path


def current_paths(spark: SparkSession, target: str, appended: list[str] | None = None) -> list[str]:
    """What holds the content of ``target``: itself, or its newest version and the files appended since.

    With ``appended``, an earlier answer of :func:`appended_files`, files that
    came later are left out.
    """
    root = target.rstrip("/")
    versions = committed_versions(spark, target)
    if not versions:
        return [target] if appended is None else [f"{root}/{name}" for name in appended]
    names = appended_files(spark, target) if appended is None else appended
    log = f"{root}/{REPLACED}/{versions[-1]}"
    fs, hpath, _ = _fs(spark, log)
    replaced = {row[0] for row in spark.read.text(log).toLocalIterator()} if fs.exists(hpath) else set()
    return [f"{root}/{versions[-1]}", *[f"{root}/{name}" for name in names if name not in replaced]]


def read_current(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The content of ``target``; empty when nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(*current_paths(spark, target))
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise
