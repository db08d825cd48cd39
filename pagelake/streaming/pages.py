"""Accepting API pages as their responses arrive.

A streaming ``max`` per (run, page) keeps the highest attempt (replayed lines
collapse, late retries win). Each micro-batch appends the pages it changed to
a log partitioned by run, then recomputes the cut-off of only the runs it
touched and replaces their partitions of the page table. A page row carries
``accepted``: a late retry that turns a page into data can extend a run, and a
run that loses its accepted pages still gets its partition rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from pagelake.operators import responses as resp
from pagelake.sources.storage import read_table, write_table
from pagelake.streaming.bronze import start_stream

RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType(), True),
        StructField("run_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("content_type", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

_LATEST_FIELDS = ("attempt", "response_id", "http_status", "kind", "records")

LATEST_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("response_id", LongType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("kind", StringType(), True),
        StructField("records", IntegerType(), True),
    ]
)

PAGES_SCHEMA = StructType(
    [
        StructField("page", IntegerType(), True),
        StructField("records", IntegerType(), True),
        StructField("accepted", BooleanType(), True),
        StructField("run_id", LongType(), True),
    ]
)


def read_responses(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def accept_pages_stream(
    responses: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintains ``out/pages`` (one row per logged page with its accepted flag), run by run."""
    latest = resp.classify(responses).groupBy("run_id", "page").agg(F.max(F.struct(*_LATEST_FIELDS)).alias("_r"))
    log_path, pages_path = f"{out}/_latest", f"{out}/pages"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("run_id", "page", *[F.col(f"_r.{f}").alias(f) for f in _LATEST_FIELDS])
        changed.repartition("run_id").write.mode("append").partitionBy("run_id").parquet(log_path)
        touched = changed.select("run_id").distinct()
        logged = read_table(spark, log_path, LATEST_SCHEMA).join(touched, "run_id", "left_semi")
        current = logged.groupBy("run_id", "page").agg(F.max(F.struct(*_LATEST_FIELDS)).alias("_r")).select(
            "run_id", "page", *[F.col(f"_r.{f}").alias(f) for f in _LATEST_FIELDS]
        )
        cut = resp.cutoffs(current)
        flagged = current.join(cut, "run_id").select(
            "run_id", "page", "records",
            ((F.col("kind") == F.lit(resp.DATA)) & (F.col("page") >= 1) & (F.col("page") < F.col("cutoff_page")))
            .alias("accepted"),
        )
        write_table(flagged.repartition("run_id"), pages_path, ("run_id",), dynamic=True)

    return start_stream(latest, merge, checkpoint, "update", available_now, state_partitions)


def accepted_pages(spark: SparkSession, out: str) -> DataFrame:
    """run_id, page, records of every accepted page kept by ``accept_pages_stream``."""
    pages = read_table(spark, f"{out}/pages", PAGES_SCHEMA)
    return pages.where(F.col("accepted")).select("run_id", "page", "records")
