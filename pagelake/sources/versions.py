"""Stored tables whose readers switch to new content in one step.

New content is written to a version folder of its own, which no reader looks
at. Once it is complete and checked, one line in the table's log publishes it. A job
that fails or is stopped before that line leaves every reader where it was,
and what it wrote is never read. Nothing is deleted.

The log names *entries*: a table may hold one entry (the whole table), or many that
are published apart, one for each run or listing. An entry's latest line counts.
One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagelake.sources.storage import exists

LOG = "entry string, version string, published_at timestamp, number long"
WHOLE = "all"


def new_version() -> str:
    return uuid.uuid4().hex


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/version={version}"


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def write_version(rows: DataFrame, root: str, version: str, partition_by: Sequence[str] = ()) -> None:
    """Stores ``rows`` as an unpublished version; few files per partition, while a dominant one is split over tasks."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.parquet(version_path(root, version), partitionBy=list(partition_by) or None)


def read_versions(spark: SparkSession, root: str, schema: StructType | str, versions: Sequence[str]) -> DataFrame:
    """The rows of the given versions, with the column ``version`` last."""
    empty = spark.createDataFrame([], schema)
    if not versions:
        return empty.withColumn("version", F.lit(None).cast("string"))
    whole = StructType([*empty.schema.fields, StructField("version", StringType())])
    reader = spark.read.schema(whole).option("basePath", f"{root.rstrip('/')}/versions")
    return reader.parquet(*[version_path(root, version) for version in versions]).select(*empty.columns, "version")


def publish(spark: SparkSession, root: str, version: str, entries: DataFrame | None = None) -> None:
    """Makes readers see ``version`` for each of ``entries`` (a column ``entry``; the whole table by default)."""
    if entries is None:
        entries = spark.createDataFrame([(WHOLE,)], "entry string")
    last = published_log(spark, root).agg(F.max("number")).first()[0] or 0
    line = entries.select(
        F.col("entry").cast("string"), F.lit(version).alias("version"), F.current_timestamp().alias("published_at"), F.lit(last + 1).cast("long").alias("number")
    )
    # a single file: the line appears whole or not at all
    line.coalesce(1).write.mode("append").parquet(log_path(root))


def published_log(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the log; a log that exists but cannot be read is an error."""
    if not exists(spark, log_path(root)):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(log_path(root))


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Every version that the log names, the oldest first: one for each call that published something."""
    named = published_log(spark, root).groupBy("version").agg(F.min("number").alias("number"))
    return [r["version"] for r in named.orderBy("number").collect()]


def read_published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all published versions together, for tables that only grow."""
    return read_versions(spark, root, schema, published_versions(spark, root)).drop("version")


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """entry and version: what readers see of each entry."""
    return published_log(spark, root).groupBy("entry").agg(F.max_by("version", "number").alias("version"))


def current_version(spark: SparkSession, root: str, entry: str = WHOLE) -> str | None:
    found = current_versions(spark, root).where(F.col("entry") == F.lit(entry)).first()
    return found["version"] if found else None


def read_current(spark: SparkSession, root: str, schema: StructType | str, entry: str = WHOLE) -> DataFrame:
    """The published content of one entry stored alone in its version; no rows if nothing was published."""
    version = current_version(spark, root, entry)
    return read_versions(spark, root, schema, [version] if version else []).drop("version")


def read_entries(spark: SparkSession, root: str, schema: StructType | str, entry: str) -> DataFrame:
    """The published rows of all entries, where the column ``entry`` tells which entry a row belongs to."""
    current = current_versions(spark, root).toDF("_entry", "_version").checkpoint()
    rows = read_versions(spark, root, schema, [r["_version"] for r in current.select("_version").distinct().collect()])
    same = (F.col(entry).cast("string") == F.col("_entry")) & (F.col("version") == F.col("_version"))
    return rows.join(current, same, "left_semi").drop("version")
