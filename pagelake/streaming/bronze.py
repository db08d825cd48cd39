"""Streams over landed bronze files: silver, gold, latest-version upserts, hourly counts.

Silver is kept by a streaming aggregation over the distinct complete records: a
record that lands again unchanged adds nothing to the state, and a late file
can still replace an id's row when its copy is smaller; nothing is dropped.
Arriving rows go through a hash table, never through a sort of whole rows.
Each micro-batch receives all distinct records (complete mode, bounded by how
often breweries change, not by the archive), picks each id's survivor by the
rule of the batch job, and rewrites silver and gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pagelake.functions.text import silver_text
from pagelake.operators import summary
from pagelake.operators.clean import curate, require
from pagelake.plans.merging import merge_latest
from pagelake.sources.storage import read_table, write_table
from pagelake.spec import BREWERIES, LANDED_SCHEMA, TableSpec


def read_landed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bronze Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_stream(
    df: DataFrame,
    sink,
    checkpoint: str,
    mode: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Starts ``df`` into a ``foreachBatch`` sink with checkpointed progress.

    ``state_partitions`` sets how many partitions the stream's state is kept
    in; it is fixed by the first run of a checkpoint, and later restarts keep
    it. The session setting is changed only while the query starts (a stream
    runs on its own copy of the session).
    """
    spark = df.sparkSession
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)


def distinct_records(landed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Every complete record once, with how many rows hold it; the counts are what a stream keeps as its state."""
    return require(landed, spec.required).groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("rows"))


def curate_stream(
    landed: DataFrame,
    silver_path: str,
    checkpoint: str,
    gold_path: str | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keeps silver (and gold, when ``gold_path`` is given) equal to the curated bronze so far.

    Silver is rewritten partitioned by country after every micro-batch; gold is
    counted from that batch's silver, so an id whose surviving copy changes
    country or type moves between groups and is never counted twice.
    """
    spec = BREWERIES
    def publish(batch: DataFrame, batch_id: int) -> None:
        silver = curate(batch, spec).persist()
        write_table(silver.hint("rebalance", *spec.partition_by), silver_path, spec.partition_by)
        if gold_path is not None:
            write_table(summary.gold(silver).coalesce(1), gold_path)
        silver.unpersist()

    return start_stream(distinct_records(landed, spec), publish, checkpoint, "complete", available_now, state_partitions)


def upsert_latest_stream(
    landed: DataFrame, runs: DataFrame, silver_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps silver at each id's complete record from its latest run, as files arrive.

    Every micro-batch is merged into the stored silver by id, which rewrites only the buckets it has
    ids of. The stream keeps no state; a batch that a restart repeats changes nothing, and a
    late file of an older run never displaces a newer run's row.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, runs, silver_root)

    return start_stream(landed, merge, checkpoint, "append", available_now)


HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("country", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("batch_id", LongType(), True),
    ]
)


def hourly_counts_stream(
    landed: DataFrame,
    updates_path: str,
    checkpoint: str,
    lateness: str | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Rows per landing hour and (trimmed) country, however late a file arrives.

    Without ``lateness`` every hour keeps its state, so a file stored long
    after newer ones is still counted; the state holds one row per hour and
    country, which grows with the time span covered, not with the data
    volume. With ``lateness`` (say ``"4 days"``) a watermark lets Spark drop
    hours that can no longer change, for deployments that know how late
    files can arrive; rows later than that would be dropped. Each micro-batch
    appends the counts it changed to an update log; ``hourly_counts`` reads
    the newest value per hour and country.
    """
    source = landed.withWatermark("landed_at", lateness) if lateness else landed
    counted = source.groupBy(F.window("landed_at", "1 hour").alias("w"), silver_text("country").alias("country")).agg(
        F.count(F.lit(1)).alias("rows")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            F.col("w.start").alias("window_start"), "country", "rows", F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        changed.write.mode("append").parquet(updates_path)

    return start_stream(counted, append, checkpoint, "update", available_now, state_partitions)


def hourly_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """The current count per hour and country from the update log (newest batch wins)."""
    updates = read_table(spark, updates_path, HOURLY_SCHEMA)
    newest = updates.groupBy("window_start", "country").agg(F.max(F.struct("batch_id", "rows")).alias("_n"))
    return newest.select("window_start", "country", F.col("_n.rows").alias("rows"))
