"""The curated history table, in Parquet (default) or headed CSV.

Appends never rewrite earlier rows.  A CSV history keeps one header line:
the first write creates it in a file of its own, every batch appends rows
only, and reads declare the five columns instead of inferring them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedforge.functions.timefmt import SECONDS_FORMAT
from feedforge.schemas import HISTORY, HISTORY_COLUMNS
from feedforge.sources.snapshots import is_missing
from feedforge.sources.tables import read_parquet

CSV_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "timestampFormat": SECONDS_FORMAT,
    "encoding": "UTF-8",
    # Padding in ids is data: keep it on write and on read.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_TEXT = StructType([StructField(c, StringType()) for c in HISTORY_COLUMNS])


def history_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """History rows; a missing table means no history."""
    if fmt == "parquet":
        return read_parquet(spark, path, HISTORY)
    try:
        raw = spark.read.options(**CSV_OPTIONS).option("header", "false") \
            .schema(_CSV_TEXT).csv(path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], HISTORY)
        raise
    # The header line is the only row whose amount and time read as their
    # own column names; data rows always hold a number there.
    body = raw.filter(~((F.col("amount") == "amount") & (F.col("structured_at") == "structured_at")))
    return body.select(
        "raw_ref_id", "user_id", "merchant_id",
        F.col("amount").cast("double").alias("amount"),
        F.to_timestamp("structured_at", SECONDS_FORMAT).alias("structured_at"),
    )


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.option("header", "false").schema(_CSV_TEXT).csv(path).limit(1).count() > 0
    except AnalysisException as err:
        if is_missing(err):
            return False
        raise


def history_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append history rows; an empty batch writes nothing."""
    rows = df.select(*HISTORY_COLUMNS)
    if rows.isEmpty():
        return
    if fmt == "parquet":
        rows.write.mode("append").parquet(path)
        return
    spark = df.sparkSession
    if not _has_rows(spark, path):
        # The folder's one header line, in a file of its own; the rows of every
        # batch, the first included, are then written in parallel without one.
        (spark.createDataFrame([], _CSV_TEXT).coalesce(1).write.mode("append")
         .options(**CSV_OPTIONS).option("header", "true").csv(path))
    rows.write.mode("append").options(**CSV_OPTIONS).option("header", "false").csv(path)
