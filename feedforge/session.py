"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings that change results, not just speed:
#  - timestamps are formatted and bucketed into days and hours in UTC;
#  - a JSON object with a repeated key keeps the last value, as JSON
#    readers commonly do, instead of failing to parse.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for speed at scale: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and switches to broadcast joins
# once a side is measured small at run time.  Streams keep their state in
# RocksDB on the executors' disks, in a fixed share of memory, since what they
# remember grows with everything that ever landed.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every feedforge job needs; returns ``spark``."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jsc_dir = spark.sparkContext.getCheckpointDir()
    return jsc_dir or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder; a local session without one gets a private one."""
    root = _checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="feedforge-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where a job reads the same derived rows in several branches, so the
    payloads are parsed once rather than once per branch, and a lost
    executor recomputes from the staged rows instead of from the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sinks, checkpoints and staged tables.

    It lives under the shared folder named by ``spark.checkpoint.dir`` so that
    every executor sees it and a lost executor loses nothing.  Only a local
    session without that setting falls back to a private temporary folder,
    which it then also registers as the checkpoint folder.
    """
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/feedforge/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Operators that run Python on executors (such as a reviewer callable)
    send functions that refer to this package by name, so each worker must
    be able to import it.  The package is zipped once per
    application on the driver and distributed with ``addPyFile``, as
    ``--py-files`` would; an installed copy makes this a harmless repeat.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedforge-pkg-"), "feedforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
